-- The keys listed more than once, with the rows that refer to them.
WITH doubles AS (SELECT *, count(*) AS copies FROM ${lookup_listings} GROUP BY ALL HAVING copies > 1),
uses AS (
    SELECT lookup, lookup_key, count(*) AS uses
    FROM ${lookup_uses}
    WHERE fact IS DISTINCT FROM 'operations'
    GROUP BY ALL
)
SELECT lookup, entity, key_value, copies, coalesce(uses, 0) AS referring_rows,
       referring_rows * (copies - 1) AS extra_rows
FROM doubles LEFT JOIN uses USING (lookup, lookup_key)
