-- The entries that are undated or dated outside their period.
WITH dated AS (SELECT *, date_trunc('month', entry_ts)::DATE AS entry_month FROM ledger_entries)
SELECT upper(entity) AS entity, period, entry_month, date_diff('month', entry_month, period)::INT AS months_late,
       count(*) AS entries, sum(amount) AS net_amount, sum(abs(amount)) AS gross_amount
FROM dated
WHERE entry_month IS DISTINCT FROM period
GROUP BY ALL
