-- Each entity's items by week, with the change from the previous reported week.
WITH weeks AS (
    SELECT upper(entity) AS entity, item, cal_year, week_no,
           sum(amount_converted) AS amount_converted, count(DISTINCT biz_date) AS days
    FROM ${report_weeks}
    WHERE biz_date IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       amount_converted - lag(amount_converted) OVER by_week AS week_change
FROM weeks
WINDOW by_week AS (PARTITION BY entity, item ORDER BY cal_year, week_no)
