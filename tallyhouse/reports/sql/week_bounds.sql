-- The reported days of each week number, by tier.
SELECT tier, week_no, min(biz_date) AS week_start, max(biz_date) AS week_end, count(DISTINCT biz_date) AS days
FROM ${report_weeks}
WHERE biz_date IS NOT NULL
GROUP BY ALL
