-- Each unregistered alias compared with every registered alias of its entity.
WITH registered AS (SELECT DISTINCT upper(entity) AS entity, upper(account_alias) AS known FROM account_register),
used AS (
    SELECT upper(entity) AS entity, upper(account_alias) AS typed, count(*) AS entries
    FROM ledger_entries
    WHERE account_alias IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT *, list_bool_or(list_transform(generate_series(1, length(typed) + 1), lambda i:
               left(typed, i - 1) = left(known, i - 1) AND (
                   substr(typed, i + 1) = substr(known, i + 1)
                   OR substr(typed, i + 1) = substr(known, i)
                   OR substr(typed, i) = substr(known, i + 1)))) AS is_close
    FROM used LEFT JOIN registered USING (entity)
)
SELECT entity, typed AS account_alias, entries,
       count(*) FILTER (is_close) AS candidates, min(known) FILTER (is_close) AS suggestion
FROM compared
GROUP BY entity, typed, entries
HAVING count(*) FILTER (known = typed) = 0
