-- The ledger entries with their converted amount.
SELECT l.*, round(amount * factor, 4)::DECIMAL(20, 4) AS amount_converted
FROM ledger_entries AS l JOIN ${conversion_factors} USING (entity, period)
