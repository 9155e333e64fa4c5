-- The totals of the four published datasets.
WITH published AS (
    SELECT 'daily' AS dataset, entity, period, amount_converted FROM ${daily_report_view}
    UNION ALL SELECT 'third_party', entity, period, closing FROM ${balance_view}
    UNION ALL SELECT 'log', entity, period, amount_converted FROM ${ledger_view}
    UNION ALL SELECT 'operation', entity, period, amount_converted FROM ${operations_extract}
)
SELECT dataset, upper(entity) AS entity, period, count(*) AS row_count, sum(amount_converted) AS amount_converted
FROM published
GROUP BY ALL
