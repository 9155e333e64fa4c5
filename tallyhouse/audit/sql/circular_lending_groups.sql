-- The entities that reach each other, from the full closure of all loans.
WITH RECURSIVE loans AS ${lending_pairs},
reaches AS (
    SELECT lender, borrower FROM loans
    UNION
    SELECT r.lender, l.borrower FROM reaches AS r JOIN loans AS l ON l.lender = r.borrower
)
SELECT there.lender AS entity, min(there.borrower) AS group_entity, count(*) AS group_size,
       count(direct.borrower) AS borrowers
FROM reaches AS there
JOIN reaches AS back ON back.lender = there.borrower AND back.borrower = there.lender
LEFT JOIN loans AS direct ON direct.lender = there.lender AND direct.borrower = there.borrower
GROUP BY there.lender
