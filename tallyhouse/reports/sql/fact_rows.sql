-- The rows of all four facts, each with its main amount.
SELECT 'ledger' AS fact, tier, entity, period, entry_ts::DATE AS biz_date, amount, NULL::DECIMAL(20, 4) AS stake
FROM ledger_entries
UNION ALL SELECT 'balances', tier, entity, period, biz_date, closing, NULL FROM account_balances
UNION ALL SELECT 'report', tier, entity, period, biz_date, amount, NULL FROM daily_report
UNION ALL SELECT 'operations', tier, entity, period, biz_date, amount, stake FROM operating_stats
