-- The closed entries inside which the running total passes a multiple of 100,000.
WITH placed AS (
    SELECT sum(abs(amount_converted)) OVER (
               ORDER BY period, entity, entry_ts NULLS LAST, amount ROWS UNBOUNDED PRECEDING) AS running_total,
           period, entity, entry_ts, amount, abs(amount_converted) AS weight
    FROM ${converted_ledger}
    WHERE tier = 'closed' AND amount_converted <> 0
)
SELECT *, (floor(running_total)::HUGEINT // 100000 - floor(running_total - weight)::HUGEINT // 100000)::BIGINT AS hits
FROM placed
WHERE hits > 0
