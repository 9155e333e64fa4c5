-- Every day of an entity's span without a real profit figure, gathered into runs.
WITH unreported AS (
    SELECT upper(entity) AS entity,
           unnest(generate_series(min(biz_date), max(biz_date), INTERVAL 1 DAY))::DATE AS biz_date
    FROM daily_report
    GROUP BY upper(entity)
    EXCEPT
    SELECT upper(entity), biz_date FROM daily_report WHERE item = '三、利润' AND amount <> 0
),
runs AS (SELECT *, biz_date - (row_number() OVER (PARTITION BY entity ORDER BY biz_date))::INT AS run FROM unreported)
SELECT entity, min(biz_date) AS first_day, max(biz_date) AS last_day, count(*)::INT AS days
FROM runs
GROUP BY entity, run
