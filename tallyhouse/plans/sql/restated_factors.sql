-- The closed tier's conversion factors after three months are restated.
WITH chosen (period, rate_month) AS (
    VALUES (DATE '2021-12-01', DATE '2021-12-01'),
           (DATE '2022-01-01', DATE '2022-01-01'),
           (DATE '2022-02-01', DATE '2021-11-01')
)
SELECT 'closed' AS tier, entity, period,
       CASE WHEN f.currency IS NULL OR chosen.rate_month IS NULL THEN f.factor ELSE r.rate END AS factor
FROM ${conversion_factors} AS f
LEFT JOIN chosen USING (period)
LEFT JOIN fx_rates AS r ON r.currency = f.currency AND r.rate_month = chosen.rate_month
