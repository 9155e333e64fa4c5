-- Each account's runs of consecutive months in one state.
WITH states AS (
    SELECT upper(a.entity) AS entity, upper(a.account_alias) AS account_alias, period, provider, account_no, status
    FROM ${clean_accounts} AS a
    WHERE a.account_alias IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY upper(a.entity), upper(a.account_alias), period ORDER BY path DESC, row_no DESC) = 1
),
islands AS (
    SELECT *, year(period) * 12 + month(period) - row_number() OVER (
        PARTITION BY entity, account_alias, provider, account_no, status ORDER BY period) AS island
    FROM states
)
SELECT entity, account_alias, min(period) AS valid_from, (max(period) + INTERVAL 1 MONTH)::DATE AS valid_to,
       provider, account_no, status
FROM islands
GROUP BY entity, account_alias, provider, account_no, status, island
