-- Each entity's daily profit with its running totals.
WITH days AS (
    SELECT upper(entity) AS entity, biz_date, sum(amount_converted) AS profit
    FROM ${converted_report}
    WHERE item = '三、利润' AND biz_date IS NOT NULL
    GROUP BY ALL
)
SELECT d.entity, d.biz_date, d.profit,
       sum(e.profit) FILTER (e.biz_date >= date_trunc('month', d.biz_date)) AS month_to_date,
       sum(e.profit) FILTER (e.biz_date >= date_trunc('year', d.biz_date)) AS year_to_date,
       sum(e.profit) FILTER (e.biz_date >= d.biz_date - 6) AS last_7_days
FROM days AS d JOIN days AS e ON e.entity = d.entity AND e.biz_date <= d.biz_date
GROUP BY ALL
