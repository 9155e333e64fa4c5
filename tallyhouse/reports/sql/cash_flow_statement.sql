-- Each entity's months from opening to closing cash, in the reporting currency.
WITH months AS (
    SELECT entity, unnest(generate_series(min(period), max(period), INTERVAL 1 MONTH))::DATE AS period
    FROM (SELECT upper(entity) AS entity, period FROM ${fact_rows} WHERE fact IN ('ledger', 'balances'))
    GROUP BY entity
), standing AS (
    SELECT m.entity, m.period, last(closing ORDER BY b.period, biz_date, closing) AS closing
    FROM months AS m JOIN account_balances AS b ON upper(b.entity) = m.entity AND b.period <= m.period
    WHERE account_alias IS NOT NULL AND biz_date IS NOT NULL AND closing IS NOT NULL
    GROUP BY m.entity, m.period, upper(account_alias)
), flows AS (
    SELECT upper(entity) AS entity, period, sum(amount) AS everything,
           sum(amount) FILTER (subject_l1 = '充值提现') AS customers,
           sum(amount) FILTER (subject_l1 = '费用') AS expenses,
           sum(amount) FILTER (subject_l1 IN ('借入借出', '借出台湾')) AS loans
    FROM ledger_entries GROUP BY ALL
), own AS (
    SELECT m.entity, m.period, CASE WHEN c.currency IS NULL THEN 1 ELSE r.rate END AS factor,
           (SELECT coalesce(sum(closing), 0) FROM standing WHERE entity = m.entity AND period = m.period) AS cash,
           coalesce(customers, 0) AS customers, coalesce(expenses, 0) AS expenses, coalesce(loans, 0) AS loans,
           coalesce(everything, 0) AS everything
    FROM months AS m
    LEFT JOIN flows AS f ON f.entity = m.entity AND f.period = m.period
    LEFT JOIN entity_currency AS c ON upper(c.entity) = m.entity
    LEFT JOIN fx_rates AS r ON r.currency = c.currency AND r.rate_month = m.period - INTERVAL 1 MONTH
)
SELECT o.entity, o.period,
       CASE WHEN p.entity IS NULL THEN 0 ELSE round(p.cash * p.factor, 4) END AS opening_cash,
       round(o.customers * o.factor, 4) AS customer_flow,
       round(o.expenses * o.factor, 4) AS expense_flow,
       round(o.loans * o.factor, 4) AS loan_flow,
       round((o.everything - o.customers - o.expenses - o.loans) * o.factor, 4) AS other_flow,
       round(coalesce(p.cash, 0) * o.factor, 4) - opening_cash AS fx_effect,
       round(o.cash * o.factor, 4) - opening_cash - customer_flow - expense_flow - loan_flow - other_flow - fx_effect
           AS unexplained,
       round(o.cash * o.factor, 4) AS closing_cash
FROM own AS o LEFT JOIN own AS p ON p.entity = o.entity AND p.period = o.period - INTERVAL 1 MONTH
