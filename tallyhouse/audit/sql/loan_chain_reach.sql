-- The entities reached from the largest one, a level at a time.
WITH RECURSIVE loans AS ${lending_pairs},
source AS (SELECT upper(entity) AS name FROM ledger_entries GROUP BY name ORDER BY count(*) DESC, name LIMIT 1),
levels AS (
    SELECT 0 AS hops, [name] AS frontier, [name] AS seen FROM source
    UNION ALL
    SELECT hops + 1, list(DISTINCT borrower), any_value(seen) || list(DISTINCT borrower)
    FROM levels JOIN loans ON list_contains(frontier, lender) AND NOT list_contains(seen, borrower)
    GROUP BY hops
),
reached AS (SELECT unnest(frontier) AS entity, hops FROM levels)
SELECT r.entity, r.hops,
       (SELECT min(lender) FROM loans JOIN reached AS p ON p.entity = lender
        WHERE borrower = r.entity AND p.hops = r.hops - 1) AS via
FROM reached AS r
