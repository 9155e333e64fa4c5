-- What the amounts of each entity, as spelt, and period are multiplied by: 1, last month's rate or null.
SELECT m.entity, m.period, c.currency, CASE WHEN c.currency IS NULL THEN 1 ELSE r.rate END AS factor
FROM (SELECT DISTINCT entity, period FROM ${fact_rows}) AS m
LEFT JOIN entity_currency AS c ON upper(c.entity) = upper(m.entity)
LEFT JOIN fx_rates AS r ON r.currency = c.currency AND r.rate_month = m.period - INTERVAL 1 MONTH
