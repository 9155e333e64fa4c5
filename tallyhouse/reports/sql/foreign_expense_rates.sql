-- The rates in foreign-currency memos beside the rate table's.
SELECT period, memo_currency, count(*) AS entries, sum(foreign_amount) AS foreign_total,
       min(memo_rate) AS min_rate, max(memo_rate) AS max_rate,
       sum(foreign_amount::DOUBLE * memo_rate) / nullif(foreign_total, 0) AS average_rate,
       any_value(rate) AS table_rate
FROM ${expense_memo_fields}
LEFT JOIN fx_rates ON currency = memo_currency AND rate_month = period - INTERVAL 1 MONTH
WHERE foreign_amount IS NOT NULL AND memo_rate IS NOT NULL
GROUP BY period, memo_currency
