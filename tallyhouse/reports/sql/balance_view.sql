-- Each converted balance row with its account, provider and entity.
WITH rated_balances AS (SELECT * FROM account_balances JOIN ${conversion_factors} USING (entity, period))
SELECT upper(a.account_alias) AS account_alias, b.entity, upper(a.provider) AS provider, source_sheet, period,
       biz_date, balance_diff, backoffice_income, upper(b.memo) AS memo, order_adjustment,
       outflow_fee, outflow_count, outflow, inflow_fee, inflow_count, inflow, opening, closing, purpose,
       upper(a.account_memo) AS account_memo, group_name, provider_code, bank_tier, division_no, entity_code,
       group_no, closing_time, closing_cycle, leased_card_bank, company
FROM ${scaled_balances} AS b
LEFT JOIN account_register AS a ON upper(a.entity) = upper(b.entity) AND upper(a.account_alias) = upper(b.account_alias)
LEFT JOIN provider_map AS p ON upper(p.provider) = upper(a.provider)
LEFT JOIN entity_map AS e ON upper(e.entity) = upper(b.entity)
