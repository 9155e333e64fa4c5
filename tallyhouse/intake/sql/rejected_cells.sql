-- The cells for which cleaning drops a booking, loses its date or blanks a balance figure.
WITH amount_cells AS (
    SELECT *, bool_or(header = '金额' AND as_money IS NOT NULL) OVER line AS has_amount
    FROM ${typed_cells}
    WHERE sheet IN ('充值提现', '收支调整', '冻结', '借入借出', '借出台湾', '费用', '运营信息')
    WINDOW line AS (PARTITION BY path, sheet, row_no)
    QUALIFY list_has_all(list(header) OVER line, CASE sheet
        WHEN '费用' THEN ['金额', '日期', '三级科目', '摘要']
        WHEN '运营信息' THEN ['金额', '日期', '单量', '投注额']
        ELSE ['金额'] END)
),
dated_balance_cells AS (
    SELECT * FROM ${balance_cells}
    QUALIFY bool_or(header = '日期' AND kind <> 'blank') OVER (PARTITION BY path, sheet, row_no)
),
checked AS (
    SELECT path, sheet, row_no, header, text, CASE
        WHEN header = '金额' AND kind <> 'blank' AND NOT has_amount THEN 'amount_not_numeric'
        WHEN header = '日期' AND has_amount AND as_timestamp IS NULL AND sheet = '费用' THEN 'undated_expense'
        WHEN header = '日期' AND has_amount AND as_timestamp IS NULL AND kind <> 'blank' AND sheet <> '运营信息'
            THEN 'bad_date'
        END AS reason
    FROM amount_cells
    UNION ALL
    SELECT path, sheet, row_no, header, text, CASE
        WHEN header = '日期' AND as_timestamp IS NULL THEN 'bad_date'
        WHEN kind NOT IN ('blank', 'number') AND header IN (
            '期初金额', '期末金额', '收入金额', '支出金额', '收入手续费', '支出手续费',
            '收入笔数', '支出笔数', '掉补单', '后台收入', '余额差') THEN 'text_measure'
        END
    FROM dated_balance_cells
)
SELECT * FROM checked WHERE reason IS NOT NULL
