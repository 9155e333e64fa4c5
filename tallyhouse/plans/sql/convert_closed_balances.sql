-- The newly closed month's balances in both currencies.
WITH rated_balances AS (SELECT * FROM account_balances JOIN ${closing_factors} USING (tier, entity, period))
SELECT * EXCLUDE (purpose, memo) FROM ${scaled_balances}
