-- Each row of a lookup table that has a key.
SELECT 'entity' AS lookup, upper(entity) AS entity, NULL::VARCHAR AS key_value, [upper(entity)] AS lookup_key
FROM entity_map WHERE entity IS NOT NULL
UNION ALL
SELECT 'account', upper(entity), upper(account_alias), [upper(entity), upper(account_alias)]
FROM account_register WHERE account_alias IS NOT NULL
UNION ALL
SELECT 'item', NULL, item, [item] FROM subject_map WHERE item IS NOT NULL
UNION ALL
SELECT 'provider', NULL, upper(provider), [upper(provider)] FROM provider_map WHERE provider IS NOT NULL
