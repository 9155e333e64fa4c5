-- The operations records in both currencies.
SELECT tier, entity, period, biz_date, order_count, stake, amount,
       round(stake * factor, 4)::DECIMAL(20, 4) AS stake_converted,
       round(amount * factor, 4)::DECIMAL(20, 4) AS amount_converted
FROM operating_stats JOIN ${conversion_factors} USING (entity, period)
