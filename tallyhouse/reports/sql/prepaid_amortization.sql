-- Each prepaid expense spread over its months. Shares are rounded in whole ten-thousandths.
WITH prepayments AS (
    SELECT upper(entity) AS entity, date_trunc('month', entry_ts) AS first_month, duration::INT AS months,
           -amount AS cost,
           sign(cost) * ((2 * (abs(cost) * 10000)::HUGEINT + months) // (2 * months))::DECIMAL(30, 0) * 0.0001 AS share
    FROM ${expense_memo_fields}
    WHERE prepaid = 'Y' AND duration BETWEEN 1 AND 120 AND duration = floor(duration)
),
charges AS (SELECT *, unnest(generate_series(1, months))::INT AS nth FROM prepayments)
SELECT entity, (first_month + to_months(nth - 1))::DATE AS charge_month,
       sum(CASE WHEN nth < months THEN share ELSE cost - share * (months - 1) END) AS amortized,
       count(*) AS entries,
       sum(CASE WHEN nth < months THEN cost - share * nth ELSE 0 END) AS remaining
FROM charges
GROUP BY ALL
