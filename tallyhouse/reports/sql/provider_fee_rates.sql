-- Each registered provider's monthly converted volume and fees.
WITH rated_balances AS (SELECT * FROM account_balances JOIN ${conversion_factors} USING (entity, period)),
providers AS (
    SELECT period, upper(a.provider) AS provider,
           coalesce(sum(inflow), 0) + coalesce(sum(outflow), 0) AS volume,
           coalesce(sum(inflow_fee), 0) + coalesce(sum(outflow_fee), 0) AS fees
    FROM ${scaled_balances} AS b
    LEFT JOIN account_register AS a
        ON upper(a.entity) = upper(b.entity) AND upper(a.account_alias) = upper(b.account_alias)
    GROUP BY ALL
)
SELECT *, fees::DOUBLE / nullif(volume, 0) AS fee_rate,
       volume::DOUBLE / nullif(sum(volume) OVER (PARTITION BY period), 0) AS volume_share
FROM providers
