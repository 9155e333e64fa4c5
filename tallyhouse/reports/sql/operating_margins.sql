-- Each entity's monthly volume and expenses with their ratios.
WITH volumes AS (
    SELECT upper(entity) AS entity, period, sum(order_count) AS order_count,
           sum(stake_converted) AS stake, sum(amount_converted) AS amount
    FROM ${operations_extract}
    GROUP BY ALL
),
costs AS (
    SELECT upper(entity) AS entity, period, -sum(amount_converted) AS expenses
    FROM ${converted_ledger}
    WHERE subject_l1 = '费用'
    GROUP BY ALL
)
SELECT *, amount::DOUBLE / nullif(stake, 0) AS margin,
       stake::DOUBLE / nullif(order_count, 0) AS stake_per_order,
       expenses::DOUBLE / nullif(stake, 0) AS expense_ratio
FROM volumes FULL JOIN costs USING (entity, period)
