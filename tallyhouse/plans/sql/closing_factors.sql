-- The conversion factors of the newly closed month.
SELECT 'closed' AS tier, entity, period, factor FROM ${conversion_factors} WHERE period = DATE '2022-03-01'
