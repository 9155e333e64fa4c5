-- The stored expenses since the cutover with their memo fields.
WITH entries AS (
    SELECT entity, period, entry_ts, subject_l3, amount, memo, true AS structured
    FROM ledger_entries
    WHERE subject_l1 = '费用' AND entry_ts >= TIMESTAMP '2022-03-09'
)
SELECT * FROM ${parsed_memos}
