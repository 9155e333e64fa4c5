-- The closed balances after a restatement.
WITH rated_balances AS (SELECT * FROM account_balances JOIN ${restated_factors} USING (tier, entity, period))
SELECT * EXCLUDE (purpose, memo) FROM ${scaled_balances}
