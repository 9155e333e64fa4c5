-- The day cells of each report row that has an item, with the places of its sheet's markers.
WITH lines AS (
    SELECT *, max(text) FILTER (named_no = 1 AND header = '项   目') OVER (PARTITION BY path, row_no) AS item
    FROM ${typed_cells}
    WHERE sheet = '日报'
),
marked AS (
    SELECT *,
           min(row_no) FILTER (item = '九、可分配现金') OVER (PARTITION BY path) AS cash_row,
           min(row_no) FILTER (item = '坏帐') OVER (PARTITION BY path) AS debt_row,
           min(row_no) FILTER (item = '余额表') OVER (PARTITION BY path) AS balance_row,
           min(col_no) FILTER (header = '2022/5/18') OVER (PARTITION BY path) AS cutoff_col
    FROM lines
)
SELECT path, row_no, col_no, entity, period, item, header, kind, text,
       CASE WHEN regexp_full_match(header, '(\d{4}/\d\d?/\d\d?|\d{4}-\d\d?-\d\d?)( \d\d:\d\d:\d\d)?')
            THEN try_strptime(replace(header, '/', '-'), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d'])::DATE END AS biz_date,
       CASE WHEN kind = 'number' THEN as_money END AS amount,
       cash_row IS NOT NULL AND debt_row IS NOT NULL AND NOT (row_no > cash_row AND row_no < debt_row) AS in_current,
       coalesce(row_no < balance_row, false) AS in_history,
       coalesce(col_no <= cutoff_col, true) AS is_due
FROM marked
WHERE item IS NOT NULL AND named_no > 1
