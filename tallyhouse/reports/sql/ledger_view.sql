-- Each ledger entry with its memo fields, account, provider and entity.
WITH entries AS (
    SELECT *, subject_l1 = '费用' AND entry_ts >= TIMESTAMP '2022-03-09' AS structured FROM ${converted_ledger}
)
SELECT subject_l1, subject_l2, subject_l3, subject_l4, entry_ts, period, amount, l.entity, txn_count,
       upper(l.account_alias) AS account_alias, upper(a.provider) AS provider, upper(l.memo) AS memo,
       l.handler, entry_type, own_card, other_card, counterparty, upper(a.account_memo) AS account_memo,
       group_name, provider_code, bank_tier, division_no, closing_time, closing_cycle, entity_code, group_no,
       l.seq_no, user_count, quantity, unit_price, duration, note, prepaid, bundle,
       memo_currency, foreign_amount, memo_rate, amount_converted, company
FROM ${parsed_memos} AS l
LEFT JOIN account_register AS a ON upper(a.entity) = upper(l.entity) AND upper(a.account_alias) = upper(l.account_alias)
LEFT JOIN provider_map AS p ON upper(p.provider) = upper(a.provider)
LEFT JOIN entity_map AS e ON upper(e.entity) = upper(l.entity)
