-- The open balances in both currencies.
WITH rated_balances AS (SELECT * FROM account_balances JOIN ${open_factors} USING (tier, entity, period))
SELECT * EXCLUDE (purpose, memo) FROM ${scaled_balances}
