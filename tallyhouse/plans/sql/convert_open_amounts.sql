-- The open ledger, report and operations rows in both currencies.
WITH rated_rows AS (SELECT * FROM ${fact_rows} JOIN ${open_factors} USING (tier, entity, period))
SELECT * FROM ${scaled_amounts}
