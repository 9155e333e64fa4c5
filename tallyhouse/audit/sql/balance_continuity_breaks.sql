-- The account days that don't open with the previous closing balance.
WITH standing AS (
    SELECT upper(b.entity) AS entity, upper(b.account_alias) AS account_alias, biz_date, opening, closing
    FROM account_balances AS b
    WHERE b.account_alias IS NOT NULL AND biz_date IS NOT NULL AND opening IS NOT NULL AND closing IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY upper(b.entity), upper(b.account_alias), biz_date
        ORDER BY period DESC, closing DESC, opening DESC) = 1
)
SELECT entity, account_alias, biz_date, opening,
       lag(biz_date) OVER by_day AS previous_date,
       lag(closing) OVER by_day AS previous_closing,
       opening - lag(closing) OVER by_day AS difference
FROM standing
WINDOW by_day AS (PARTITION BY entity, account_alias ORDER BY biz_date)
QUALIFY difference <> 0
