-- The open tier's conversion factors: only the two open months are converted.
SELECT 'open' AS tier, entity, period,
       CASE WHEN period IN (DATE '2022-04-01', DATE '2022-05-01') THEN factor ELSE 1 END AS factor
FROM ${conversion_factors}
