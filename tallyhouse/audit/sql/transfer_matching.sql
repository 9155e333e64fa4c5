-- Each route's payments and receipts as two queues in order of day, walked one entry at a time.
WITH RECURSIVE routes AS (
    SELECT upper(entity) AS entity,
           CASE WHEN l.amount < 0 THEN own_card ELSE other_card END AS from_card,
           CASE WHEN l.amount < 0 THEN other_card ELSE own_card END AS to_card,
           abs(l.amount) AS amount,
           list(entry_ts::DATE ORDER BY entry_ts) FILTER (l.amount < 0) AS payments,
           list(entry_ts::DATE ORDER BY entry_ts) FILTER (l.amount > 0) AS receipts
    FROM ledger_entries AS l
    WHERE subject_l2 = '内部转账' AND l.amount <> 0
      AND entry_ts IS NOT NULL AND own_card IS NOT NULL AND other_card IS NOT NULL
    GROUP BY ALL
),
walk AS (
    SELECT *, NULL::DATE AS sent_day, NULL::DATE AS received_day, NULL::VARCHAR AS status FROM routes
    UNION ALL
    SELECT entity, from_card, to_card, amount,
           CASE WHEN outcome = 'unsent' THEN payments ELSE payments[2:] END,
           CASE WHEN outcome = 'unreceived' THEN receipts ELSE receipts[2:] END,
           CASE WHEN outcome <> 'unsent' THEN payments[1] END,
           CASE WHEN outcome <> 'unreceived' THEN receipts[1] END,
           outcome
    FROM (
        SELECT *, CASE WHEN receipts[1] - payments[1] BETWEEN 0 AND 3 THEN 'matched'
                       WHEN payments[1] IS NULL OR receipts[1] < payments[1] THEN 'unsent'
                       ELSE 'unreceived' END AS outcome
        FROM walk
        WHERE coalesce(payments[1], receipts[1]) IS NOT NULL
    )
)
SELECT * EXCLUDE (payments, receipts) FROM walk WHERE status IS NOT NULL
