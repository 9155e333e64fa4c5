-- The zero-profit alerts once every row has arrived.
SELECT upper(entity) AS entity, biz_date, CASE WHEN bool_and(amount = 0) THEN 'open' ELSE 'cleared' END AS status
FROM daily_report
WHERE item = '三、利润' AND amount IS NOT NULL AND date_trunc('month', biz_date) = period
GROUP BY ALL
HAVING bool_or(amount = 0)
