-- The workbooks saved since the last successful load of their month into history began.
WITH closes AS (SELECT period, max(started_at) AS closed_at FROM close_log WHERE status = 'done' GROUP BY period)
SELECT path, entity, period, modified_at, closed_at, (modified_at::DATE - closed_at::DATE)::INT AS days_late
FROM ${workbook_inventory} JOIN workbook_files USING (path) JOIN closes USING (period)
WHERE modified_at >= closed_at
