-- How often each batch was loaded: the greatest number that divides the copies of all its distinct rows.
WITH contents AS (
    SELECT 'ledger' AS fact, tier, entity, period, amount, md5(row(*COLUMNS(* EXCLUDE (entity)))::VARCHAR) AS content
    FROM ledger_entries
    UNION ALL SELECT 'balances', tier, entity, period, closing, md5(row(*COLUMNS(* EXCLUDE (entity)))::VARCHAR)
    FROM account_balances
    UNION ALL SELECT 'report', tier, entity, period, amount, md5(row(*COLUMNS(* EXCLUDE (entity)))::VARCHAR)
    FROM daily_report
    UNION ALL SELECT 'operations', tier, entity, period, amount, md5(row(*COLUMNS(* EXCLUDE (entity)))::VARCHAR)
    FROM operating_stats
), batches AS (
    SELECT fact, tier, entity, period, list(copies) AS counts, list({'copies': copies, 'amount': amount}) AS kinds
    FROM (
        SELECT fact, tier, upper(entity) AS entity, period, content, coalesce(amount, 0) AS amount, count(*) AS copies
        FROM contents GROUP BY ALL
    )
    GROUP BY ALL
), judged AS (
    SELECT fact, tier, entity, period, unnest(kinds, recursive := true),
           CASE WHEN len(counts) = 1 THEN 1
                ELSE list_max([n FOR n IN generate_series(1, counts[1]) IF list_max([c % n FOR c IN counts]) = 0])
           END AS loads
    FROM batches
)
SELECT fact, tier, entity, period, loads,
       sum(copies // loads)::BIGINT AS kept_rows, sum(copies - copies // loads)::BIGINT AS removed_rows,
       sum(amount * (copies // loads)) AS kept_amount, sum(amount * (copies - copies // loads)) AS removed_amount
FROM judged
GROUP BY ALL
