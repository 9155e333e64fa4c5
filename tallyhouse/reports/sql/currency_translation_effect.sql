-- Foreign profit at the previous month's rate and at the month's own.
SELECT upper(r.entity) AS entity, period, c.currency, sum(amount) AS profit,
       booked.rate AS booked_rate, own.rate AS own_rate,
       sum(round(amount * booked.rate, 4)) AS at_booked_rate,
       sum(round(amount * own.rate, 4)) AS at_own_rate,
       at_own_rate - at_booked_rate AS effect
FROM daily_report AS r
JOIN entity_currency AS c ON upper(c.entity) = upper(r.entity)
LEFT JOIN fx_rates AS booked ON booked.currency = c.currency AND booked.rate_month = period - INTERVAL 1 MONTH
LEFT JOIN fx_rates AS own ON own.currency = c.currency AND own.rate_month = period
WHERE item = '三、利润' AND amount IS NOT NULL
GROUP BY upper(r.entity), period, c.currency, booked.rate, own.rate
