-- The rows of the six ledger sheets whose amount reads as a number.
SELECT path, sheet, row_no, entity, period,
       max(as_count) FILTER (header = '序号') AS seq_no,
       max(as_timestamp) FILTER (header = '日期') AS entry_ts,
       max(text) FILTER (header = '一级科目') AS subject_l1,
       max(text) FILTER (header = '二级科目') AS subject_l2,
       max(text) FILTER (header = '三级科目') AS subject_l3,
       max(text) FILTER (header = '类型') AS entry_type,
       max(text) FILTER (header = '简称') AS account_alias,
       max(text) FILTER (header = '三方名/银行名') AS provider,
       max(as_money) FILTER (header = '金额') AS amount,
       max(as_count) FILTER (header = '充提笔数') AS txn_count,
       max(as_count) FILTER (header = '充提人数') AS user_count,
       max(text) FILTER (header = '本方卡号') AS own_card,
       max(text) FILTER (header = '对方卡号') AS other_card,
       max(text) FILTER (header = '经手人') AS handler,
       max(text) FILTER (header = '摘要') AS memo,
       list_has_all(list(header), ['日期', '三级科目', '摘要']) AS has_expense_headers
FROM ${typed_cells}
WHERE sheet IN ('充值提现', '收支调整', '冻结', '借入借出', '借出台湾', '费用')
GROUP BY path, sheet, row_no, entity, period
HAVING amount IS NOT NULL
