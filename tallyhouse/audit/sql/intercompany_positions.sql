-- The converted loans between each pair of entities, by the side that booked them.
WITH owners AS (
    SELECT account_no, any_value(upper(entity)) AS holder
    FROM account_register
    WHERE account_no <> ''
    GROUP BY account_no
    HAVING count(DISTINCT upper(entity)) = 1
),
loans AS (
    SELECT upper(entity) AS booker, least(booker, holder) AS entity_a, greatest(booker, holder) AS entity_b,
           amount_converted
    FROM ${converted_ledger} JOIN owners ON account_no = other_card
    WHERE subject_l1 = '借入借出' AND booker <> holder
)
SELECT entity_a, entity_b,
       coalesce(sum(amount_converted) FILTER (booker = entity_a), 0) AS net_a,
       coalesce(sum(amount_converted) FILTER (booker = entity_b), 0) AS net_b,
       net_a + net_b AS mismatch, count(*) AS entries, count(*) - count(amount_converted) AS unconverted_entries
FROM loans
GROUP BY entity_a, entity_b
