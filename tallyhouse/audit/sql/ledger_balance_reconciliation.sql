-- Each account day's net movement by the ledger and by the balance sheet.
WITH booked AS (
    SELECT upper(entity) AS entity, upper(account_alias) AS account_alias, entry_ts::DATE AS biz_date,
           sum(amount) AS ledger_net
    FROM ledger_entries
    WHERE account_alias IS NOT NULL AND entry_ts IS NOT NULL
    GROUP BY ALL
),
shown AS (
    SELECT upper(entity) AS entity, upper(account_alias) AS account_alias, biz_date,
           coalesce(sum(inflow), 0) - coalesce(sum(outflow), 0) AS balance_net
    FROM account_balances
    WHERE account_alias IS NOT NULL AND biz_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, coalesce(ledger_net, 0) - coalesce(balance_net, 0) AS difference,
       CASE WHEN shown.entity IS NULL THEN 'ledger_only'
            WHEN booked.entity IS NULL THEN 'balance_only'
            WHEN ledger_net = balance_net THEN 'matched'
            ELSE 'different' END AS status
FROM booked FULL JOIN shown USING (entity, account_alias, biz_date)
