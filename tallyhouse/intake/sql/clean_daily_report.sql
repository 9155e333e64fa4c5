-- The report records by the current layout, up to the cutoff day.
SELECT path, row_no, col_no, entity, period, item, biz_date, amount
FROM ${report_day_cells}
WHERE in_current AND is_due
