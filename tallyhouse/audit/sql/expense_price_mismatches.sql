-- The expenses whose amount isn't their quantity times their unit price.
SELECT entity, period, entry_ts, subject_l4, quantity, unit_price, amount,
       round(quantity * unit_price, 4) AS expected, abs(amount) - expected AS difference
FROM ${expense_memo_fields}
WHERE abs(difference) > 0.01
