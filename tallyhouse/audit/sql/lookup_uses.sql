-- Each time a row refers to a lookup table: the row's entity, and the key as the table would list it.
WITH by_account AS (
    SELECT entity, account_alias FROM ledger_entries UNION ALL SELECT entity, account_alias FROM account_balances
)
SELECT 'entity' AS lookup, fact, upper(entity) AS entity, NULL::VARCHAR AS key_value, [upper(entity)] AS lookup_key
FROM ${fact_rows}
UNION ALL
SELECT 'account', NULL, upper(entity), upper(account_alias), [upper(entity), upper(account_alias)] FROM by_account
UNION ALL
SELECT 'item', NULL, upper(entity), item, [item] FROM daily_report
UNION ALL
SELECT 'provider', NULL, upper(entity), upper(provider), [upper(provider)] FROM account_register
