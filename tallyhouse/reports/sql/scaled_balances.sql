-- The rows of a relation `rated_balances`, each money column multiplied by its `factor` and kept as well.
SELECT entity, period, source_sheet, biz_date, account_alias, inflow_count, outflow_count,
       round(b.opening * factor, 4)::DECIMAL(20, 4) AS opening, b.opening AS opening_orig,
       round(b.closing * factor, 4)::DECIMAL(20, 4) AS closing, b.closing AS closing_orig,
       round(b.inflow * factor, 4)::DECIMAL(20, 4) AS inflow, b.inflow AS inflow_orig,
       round(b.outflow * factor, 4)::DECIMAL(20, 4) AS outflow, b.outflow AS outflow_orig,
       round(b.inflow_fee * factor, 4)::DECIMAL(20, 4) AS inflow_fee, b.inflow_fee AS inflow_fee_orig,
       round(b.outflow_fee * factor, 4)::DECIMAL(20, 4) AS outflow_fee, b.outflow_fee AS outflow_fee_orig,
       round(b.order_adjustment * factor, 4)::DECIMAL(20, 4) AS order_adjustment,
       b.order_adjustment AS order_adjustment_orig,
       round(b.backoffice_income * factor, 4)::DECIMAL(20, 4) AS backoffice_income,
       b.backoffice_income AS backoffice_income_orig,
       round(b.balance_diff * factor, 4)::DECIMAL(20, 4) AS balance_diff, b.balance_diff AS balance_diff_orig,
       purpose, memo
FROM rated_balances AS b
