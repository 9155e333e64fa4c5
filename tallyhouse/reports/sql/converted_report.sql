-- The report rows with their converted amount.
SELECT r.*, round(amount * factor, 4)::DECIMAL(20, 4) AS amount_converted
FROM daily_report AS r JOIN ${conversion_factors} USING (entity, period)
