-- The entries of the five plain ledger sheets.
SELECT * EXCLUDE (has_expense_headers), entry_ts::DATE AS entry_day
FROM ${ledger_sheet_entries}
WHERE sheet <> '费用'
