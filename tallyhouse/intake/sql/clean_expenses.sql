-- The dated entries of the expense sheet, with memos parsed from the cutover on.
WITH entries AS (
    SELECT * EXCLUDE (sheet, has_expense_headers), entry_ts >= TIMESTAMP '2022-03-09' AS structured
    FROM ${ledger_sheet_entries}
    WHERE sheet = '费用' AND has_expense_headers AND entry_ts IS NOT NULL
)
SELECT * FROM ${parsed_memos}
