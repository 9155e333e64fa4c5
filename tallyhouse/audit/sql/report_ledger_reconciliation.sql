-- The entity days on which a reported item differs from the ledger.
WITH in_report AS (
    SELECT upper(entity) AS entity, biz_date, item, sum(amount) AS amount FROM daily_report GROUP BY ALL
),
in_ledger AS (
    SELECT upper(entity) AS entity, entry_ts::DATE AS biz_date,
           CASE WHEN subject_l1 = '费用' THEN '费用' ELSE nullif(subject_l2, '费用') END AS item, sum(amount) AS amount
    FROM ledger_entries
    GROUP BY ALL
)
SELECT entity, biz_date, item, coalesce(in_report.amount, 0) AS reported, coalesce(in_ledger.amount, 0) AS booked,
       reported - booked AS difference
FROM in_report FULL JOIN in_ledger USING (entity, biz_date, item)
WHERE item IN ('充值', '提现', '费用') AND biz_date IS NOT NULL AND difference <> 0
