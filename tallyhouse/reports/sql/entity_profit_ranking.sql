-- Entities ranked by monthly profit, against the month before.
WITH monthly AS (
    SELECT period, upper(entity) AS entity, sum(amount_converted) AS profit
    FROM ${converted_report}
    WHERE item = '三、利润' AND amount_converted IS NOT NULL
    GROUP BY ALL
),
ranked AS (SELECT *, rank() OVER (PARTITION BY period ORDER BY profit DESC) AS profit_rank FROM monthly)
SELECT r.*, p.profit_rank AS previous_rank, r.profit - p.profit AS profit_change
FROM ranked AS r LEFT JOIN ranked AS p ON p.entity = r.entity AND p.period = r.period - INTERVAL 1 MONTH
