-- Each account with all accounts that chains of shared values lead to.
WITH RECURSIVE named AS (
    SELECT [upper(entity), upper(account_alias)] AS account,
           ['number ' || nullif(account_no, ''),
            'login ' || nullif(login_name, ''),
            'phone ' || nullif(phone, '')] AS ties
    FROM account_register
    WHERE account_alias IS NOT NULL
),
held AS (SELECT account, unnest(ties) AS tie FROM named),
links AS (SELECT DISTINCT a.account, b.account AS other FROM held AS a JOIN held AS b USING (tie)),
connected AS (
    SELECT DISTINCT account, account AS other FROM named
    UNION
    SELECT c.account, l.other FROM connected AS c JOIN links AS l ON l.account = c.other
)
SELECT account[1] AS entity, account[2] AS account_alias, min(other)[1] AS group_entity, min(other)[2] AS group_alias,
       count(*) AS group_accounts, count(DISTINCT other[1]) AS group_entities
FROM connected
GROUP BY account
