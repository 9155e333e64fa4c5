-- The registered accounts without a booking in the thirty days up to the run date.
WITH registered AS (
    SELECT DISTINCT upper(entity) AS entity, upper(account_alias) AS account_alias
    FROM account_register
    WHERE account_alias IS NOT NULL
),
booked AS (
    SELECT upper(entity) AS entity, upper(account_alias) AS account_alias, max(entry_ts)::DATE AS last_entry_day
    FROM ledger_entries
    WHERE entry_ts::DATE <= DATE '2022-05-20'
    GROUP BY ALL
),
held AS (
    SELECT upper(entity) AS entity, upper(account_alias) AS account_alias,
           first(closing ORDER BY biz_date DESC, period DESC, closing DESC) AS last_closing
    FROM account_balances
    WHERE biz_date <= DATE '2022-05-20' AND closing IS NOT NULL
    GROUP BY ALL
)
SELECT entity, account_alias, last_entry_day, (DATE '2022-05-20' - last_entry_day)::INT AS idle_days, last_closing
FROM registered LEFT JOIN booked USING (entity, account_alias) LEFT JOIN held USING (entity, account_alias)
WHERE last_entry_day IS NULL OR last_entry_day < DATE '2022-04-21'
