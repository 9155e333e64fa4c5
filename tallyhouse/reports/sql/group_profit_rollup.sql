-- Monthly profit overall and by group, company and entity.
WITH placed AS (
    SELECT period, group_no, company, upper(r.entity) AS entity, amount_converted
    FROM ${converted_report} AS r LEFT JOIN entity_map AS e ON upper(e.entity) = upper(r.entity)
    WHERE item = '三、利润'
)
SELECT period, (3 - grouping(group_no) - grouping(company) - grouping(entity))::INT AS depth, group_no, company, entity,
       sum(amount_converted) AS profit, count(DISTINCT entity) AS entities
FROM placed
GROUP BY period, ROLLUP (group_no, company, entity)
