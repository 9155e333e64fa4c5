-- The entity months held in both tiers, with the size of the tiers' intersection.
WITH whole_rows AS (
    SELECT 'ledger' AS fact, * REPLACE (upper(entity) AS entity) FROM ledger_entries
    UNION ALL BY NAME
    SELECT 'balances' AS fact, * REPLACE (upper(entity) AS entity), closing AS amount FROM account_balances
    UNION ALL BY NAME
    SELECT 'report' AS fact, * REPLACE (upper(entity) AS entity) FROM daily_report
    UNION ALL BY NAME
    SELECT 'operations' AS fact, * REPLACE (upper(entity) AS entity) FROM operating_stats
),
common AS (
    SELECT * EXCLUDE (tier) FROM whole_rows WHERE tier = 'open'
    INTERSECT ALL
    SELECT * EXCLUDE (tier) FROM whole_rows WHERE tier = 'closed'
)
SELECT fact, entity, period,
       count(*) FILTER (tier = 'open') AS open_rows,
       count(*) FILTER (tier = 'closed') AS closed_rows,
       (SELECT count(*) FROM common AS c
        WHERE c.fact = w.fact AND c.entity = w.entity AND c.period = w.period) AS shared_rows,
       sum(amount) FILTER (tier = 'open') AS open_amount,
       sum(amount) FILTER (tier = 'closed') AS closed_amount
FROM whole_rows AS w
GROUP BY fact, entity, period
HAVING open_rows > 0 AND closed_rows > 0
