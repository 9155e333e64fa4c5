-- The rows of the balance sheets whose date isn't blank.
SELECT path, sheet AS source_sheet, row_no, entity, period,
       (max(as_timestamp) FILTER (header = '日期'))::DATE AS biz_date,
       max(text) FILTER (header = '简称') AS account_alias,
       max(text) FILTER (header = '三方名/银行名') AS provider,
       max(text) FILTER (header = '用途') AS purpose,
       max(as_money) FILTER (header = '期初金额' AND kind = 'number') AS opening,
       max(as_money) FILTER (header = '期末金额' AND kind = 'number') AS closing,
       max(as_money) FILTER (header = '收入金额' AND kind = 'number') AS inflow,
       max(as_money) FILTER (header = '支出金额' AND kind = 'number') AS outflow,
       max(as_money) FILTER (header = '收入手续费' AND kind = 'number') AS inflow_fee,
       max(as_money) FILTER (header = '支出手续费' AND kind = 'number') AS outflow_fee,
       max(as_money) FILTER (header = '掉补单' AND kind = 'number') AS order_adjustment,
       max(as_money) FILTER (header = '后台收入' AND kind = 'number') AS backoffice_income,
       max(as_money) FILTER (header = '余额差' AND kind = 'number') AS balance_diff,
       max(as_count) FILTER (header = '收入笔数' AND kind = 'number') AS inflow_count,
       max(as_count) FILTER (header = '支出笔数' AND kind = 'number') AS outflow_count,
       max(text) FILTER (header = '摘要') AS memo
FROM ${balance_cells}
GROUP BY path, sheet, row_no, entity, period
HAVING count(text) FILTER (header = '日期') > 0
