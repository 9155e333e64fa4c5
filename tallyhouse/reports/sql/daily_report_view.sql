-- Each report row with its entity, subjects and week.
WITH weeks AS (
    SELECT *, min(biz_date) OVER same_week AS week_start, max(biz_date) OVER same_week AS week_end
    FROM ${report_weeks}
    WINDOW same_week AS (PARTITION BY tier, week_no)
)
SELECT r.item, biz_date, amount, r.entity, period, amount_converted, division_no, office_no,
       subject_l1, subject_l2, subject_l3, account_code, closing_cycle, group_no, region, company,
       week_no, week_start, week_end
FROM weeks AS r
LEFT JOIN entity_map AS e ON upper(e.entity) = upper(r.entity)
LEFT JOIN subject_map AS s ON s.item = r.item
