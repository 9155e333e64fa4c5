-- The groups of two or more entries that look alike.
SELECT upper(entity) AS entity, entry_ts::DATE AS entry_day, upper(account_alias) AS account_alias, amount, other_card,
       upper(memo) AS memo, count(*) AS copies, count(DISTINCT period) AS periods,
       sum(amount) - any_value(amount) AS excess_amount
FROM ledger_entries
WHERE entry_ts IS NOT NULL AND amount <> 0
GROUP BY ALL
HAVING copies > 1
