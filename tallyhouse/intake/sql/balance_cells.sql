-- The cells of the balance sheets up to and including the memo column.
SELECT *
FROM ${typed_cells}
WHERE sheet IN ('余额表-银行', '余额表-三方')
QUALIFY col_no <= min(col_no) FILTER (header = '摘要') OVER (PARTITION BY path, sheet, row_no)
