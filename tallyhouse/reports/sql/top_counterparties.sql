-- The ten payees with the highest converted spending per month and subject.
WITH payees AS (
    SELECT period, subject_l3, counterparty, -sum(round(amount * factor, 4)) AS spend,
           count(*) AS entries, count(DISTINCT upper(entity)) AS entities
    FROM ${expense_memo_fields} JOIN ${conversion_factors} USING (entity, period)
    WHERE counterparty <> '' AND factor IS NOT NULL
    GROUP BY ALL
)
SELECT period, subject_l3,
       (row_number() OVER (PARTITION BY period, subject_l3 ORDER BY spend DESC, counterparty))::INT AS place,
       counterparty, spend, entries, entities
FROM payees
QUALIFY place <= 10
