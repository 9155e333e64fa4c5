-- The ledger, report and operations rows of a relation `rated_rows`, multiplied by its `factor`.
SELECT fact, entity, period, biz_date,
       amount, round(amount * factor, 4)::DECIMAL(20, 4) AS amount_converted,
       stake, round(stake * factor, 4)::DECIMAL(20, 4) AS stake_converted
FROM rated_rows
WHERE fact <> 'balances'
