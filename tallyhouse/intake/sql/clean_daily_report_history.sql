-- The report records by the history layout.
SELECT path, row_no, col_no, entity, period, item, biz_date, amount
FROM ${report_day_cells}
WHERE in_history
