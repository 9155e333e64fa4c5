-- The balance rows that don't add up.
SELECT entity, period, tier, account_alias, biz_date, opening, closing,
       opening + coalesce(inflow, 0) + coalesce(order_adjustment, 0)
           - coalesce(outflow, 0) - coalesce(inflow_fee, 0) - coalesce(outflow_fee, 0) AS expected_closing,
       closing - expected_closing AS difference
FROM account_balances
WHERE difference <> 0
