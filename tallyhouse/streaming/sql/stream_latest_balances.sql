-- Each account's latest balance once every row has arrived.
SELECT upper(b.entity) AS entity, upper(b.account_alias) AS account_alias, biz_date, period, closing
FROM account_balances AS b
WHERE b.account_alias IS NOT NULL AND biz_date IS NOT NULL AND closing IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY upper(b.entity), upper(b.account_alias) ORDER BY biz_date DESC, period DESC, closing DESC) = 1
