-- Each entity's cash on every day, from each account's latest balance by then.
WITH standing AS (
    SELECT upper(entity) AS entity, upper(account_alias) AS account_alias, biz_date,
           first(closing ORDER BY period DESC, closing DESC) AS closing
    FROM account_balances
    WHERE account_alias IS NOT NULL AND biz_date IS NOT NULL AND closing IS NOT NULL
    GROUP BY ALL
),
calendar AS (
    SELECT entity, unnest(generate_series(min(biz_date), max(biz_date), INTERVAL 1 DAY))::DATE AS biz_date
    FROM standing
    GROUP BY entity
),
carried AS (
    SELECT c.entity, c.biz_date, s.account_alias,
           arg_max(s.closing, s.biz_date) AS closing, max(s.biz_date) AS reported_on
    FROM calendar AS c JOIN standing AS s ON s.entity = c.entity AND s.biz_date <= c.biz_date
    GROUP BY ALL
)
SELECT entity, biz_date, sum(closing) AS cash, count(*) AS accounts,
       count(*) FILTER (reported_on = biz_date) AS reported_accounts
FROM carried
GROUP BY ALL
