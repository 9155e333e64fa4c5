-- The rates that the foreign entities' rows need.
SELECT c.currency, period, (period - INTERVAL 1 MONTH)::DATE AS rate_month, r.rate,
       CASE WHEN r.currency IS NULL THEN 'missing' WHEN r.rate IS NULL THEN 'null_rate' ELSE 'ok' END AS status,
       count(DISTINCT upper(f.entity)) AS entities, count(*) AS fact_rows
FROM ${fact_rows} AS f
JOIN entity_currency AS c ON upper(c.entity) = upper(f.entity)
LEFT JOIN fx_rates AS r ON r.currency = c.currency AND r.rate_month = period - INTERVAL 1 MONTH
GROUP BY ALL
