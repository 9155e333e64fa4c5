-- The closed ledger, report and operations rows after a restatement.
WITH rated_rows AS (SELECT * FROM ${fact_rows} JOIN ${restated_factors} USING (tier, entity, period))
SELECT * FROM ${scaled_amounts}
