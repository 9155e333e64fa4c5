-- The rows of the account sheets, bound by position.
WITH stripped AS (
    SELECT *, CASE WHEN named_no IN (6, 8) THEN trim(text, E' \t\r\n') ELSE text END AS label
    FROM ${typed_cells}
    WHERE sheet = '三方与银行资料'
),
positioned AS (
    SELECT path, row_no, entity, period,
           list(CASE WHEN label NOT IN ('nan', 'NaT', 'None') THEN label END ORDER BY named_no) AS labels,
           max(as_count) FILTER (named_no = 1 AND kind = 'number') AS seq_no,
           max(as_money) FILTER (named_no = 12 AND kind = 'number') AS price,
           max(as_loose_date) FILTER (named_no = 13) AS purchase_date
    FROM stripped
    GROUP BY path, row_no, entity, period
    HAVING count(*) = 17 AND count(text) FILTER (named_no = 3) = 1
)
SELECT path, row_no, entity, period, seq_no,
       labels[2] AS account_type, labels[3] AS account_alias, labels[4] AS provider, labels[5] AS holder,
       labels[6] AS account_no, labels[7] AS login_name, labels[8] AS phone, labels[9] AS province,
       labels[10] AS city, labels[11] AS credit_grade, price, purchase_date, labels[14] AS status,
       labels[15] AS leased_card_bank, labels[16] AS handler, labels[17] AS account_memo
FROM positioned
