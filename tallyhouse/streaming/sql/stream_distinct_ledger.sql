-- The distinct entries of each entity and month once every entry has arrived.
SELECT entity, period, count(*) AS entries, sum(amount) AS amount
FROM (
    SELECT DISTINCT * EXCLUDE (tier) REPLACE (upper(entity) AS entity, entry_ts::DATE AS entry_ts) FROM ledger_entries
)
GROUP BY ALL
