-- The workbooks without a file of the same name in the next month.
WITH workbooks AS (
    SELECT period, split_part(path, '/', -1) AS file_name, entity FROM ${workbook_inventory} WHERE status = 'workbook'
)
SELECT DISTINCT w.*,
       EXISTS (SELECT 1 FROM workbooks AS n
               WHERE n.period = w.period + INTERVAL 1 MONTH AND upper(n.entity) = upper(w.entity)) AS entity_continues
FROM workbooks AS w
WHERE w.period < DATE '2022-05-01'
  AND NOT EXISTS (SELECT 1 FROM workbooks AS n
                  WHERE n.period = w.period + INTERVAL 1 MONTH AND n.file_name = w.file_name)
