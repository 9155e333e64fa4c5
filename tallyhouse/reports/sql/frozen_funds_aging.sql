-- What releases leave of each account's freezes, oldest first, by age.
WITH movements AS (
    SELECT upper(entity) AS entity, upper(account_alias) AS account_alias, entry_ts::DATE AS frozen_on, amount
    FROM ledger_entries
    WHERE subject_l1 = '冻结' AND account_alias IS NOT NULL AND entry_ts::DATE <= DATE '2022-05-20'
),
freezes AS (
    SELECT *, DATE '2022-05-20' - frozen_on AS age,
           least(-amount, sum(greatest(-amount, 0)) OVER (account ORDER BY frozen_on ROWS UNBOUNDED PRECEDING)
                          - sum(greatest(amount, 0)) OVER account) AS remaining
    FROM movements
    WINDOW account AS (PARTITION BY entity, account_alias)
)
SELECT entity, account_alias, sum(remaining) AS outstanding, min(frozen_on) AS oldest_day,
       coalesce(sum(remaining) FILTER (age <= 30), 0) AS days_0_30,
       coalesce(sum(remaining) FILTER (age BETWEEN 31 AND 90), 0) AS days_31_90,
       coalesce(sum(remaining) FILTER (age > 90), 0) AS days_over_90
FROM freezes
WHERE remaining > 0
GROUP BY ALL
