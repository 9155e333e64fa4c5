-- Row counts before and after three closed months are deleted.
SELECT fact, tier, period, count(*) AS rows_before,
       count(*) FILTER (
           tier = 'open' OR fact = 'operations' OR period NOT BETWEEN DATE '2021-11-01' AND DATE '2022-01-01'
       ) AS rows_after
FROM ${fact_rows}
GROUP BY ALL
