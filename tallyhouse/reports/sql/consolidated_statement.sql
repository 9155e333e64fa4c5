-- Each month's converted report with subtotals at the three subject levels.
SELECT period, (3 - grouping(subject_l2) - grouping(subject_l3))::INT AS depth, subject_l1, subject_l2, subject_l3,
       sum(r.amount_converted) AS amount_converted,
       count(*) AS row_count,
       count(*) FILTER (r.amount IS NOT NULL AND r.amount_converted IS NULL) AS unconverted_rows
FROM ${converted_report} AS r LEFT JOIN subject_map USING (item)
GROUP BY period, subject_l1, ROLLUP (subject_l2, subject_l3)
