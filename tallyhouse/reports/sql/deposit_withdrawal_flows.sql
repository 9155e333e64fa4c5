-- Each company's daily converted deposits and withdrawals.
SELECT company, entry_ts::DATE AS entry_day,
       coalesce(sum(amount_converted) FILTER (subject_l2 = '充值'), 0) AS deposits,
       -coalesce(sum(amount_converted) FILTER (subject_l2 = '提现'), 0) AS withdrawals,
       deposits - withdrawals AS net_flow,
       coalesce(sum(txn_count) FILTER (subject_l2 = '充值'), 0)::BIGINT AS deposit_txns,
       coalesce(sum(txn_count) FILTER (subject_l2 = '提现'), 0)::BIGINT AS withdrawal_txns,
       count(*) - count(amount_converted) AS unconverted_entries
FROM ${converted_ledger} AS l LEFT JOIN entity_map AS e ON upper(e.entity) = upper(l.entity)
WHERE subject_l2 IN ('充值', '提现')
GROUP BY company, entry_day
