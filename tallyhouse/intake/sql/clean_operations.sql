-- The rows of the operations sheets whose amount reads as a number.
WITH figures AS (
    SELECT *,
           translate(replace(text, ',', ''), '０１２３４５６７８９', '0123456789') AS plain,
           CASE kind
               WHEN 'number' THEN as_money
               WHEN 'text' THEN coalesce(
                   CASE WHEN regexp_full_match(plain, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                        THEN TRY_CAST(trim(plain) AS DECIMAL(20, 4)) END,
                   TRY_CAST(regexp_extract(plain, '\d+\.\d+') AS DECIMAL(20, 4)))
           END AS figure
    FROM ${typed_cells}
    WHERE sheet = '运营信息'
)
SELECT path, row_no, entity, period,
       max(as_loose_date) FILTER (header = '日期') AS biz_date,
       max(figure) FILTER (header = '单量') AS order_count,
       max(figure) FILTER (header = '投注额') AS stake,
       max(as_money) FILTER (header = '金额') AS amount
FROM figures
GROUP BY path, row_no, entity, period
HAVING amount IS NOT NULL AND list_has_all(list(header), ['日期', '单量', '投注额'])
