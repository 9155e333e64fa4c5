-- Each file name's newest workbook among the two open months.
SELECT path, entity, period
FROM ${workbook_inventory}
WHERE load_job = 'daily'
QUALIFY period = max(period) OVER (PARTITION BY split_part(path, '/', -1))
