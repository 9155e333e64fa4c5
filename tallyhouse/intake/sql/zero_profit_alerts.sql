-- The workbooks whose first profit line is the number 0 on the cutoff day.
SELECT path, entity, period, DATE '2022-05-18' AS cutoff_day, '未到帐' AS alert
FROM ${report_day_cells}
WHERE in_current AND period = DATE '2022-05-01' AND item = '三、利润' AND header = '2022/5/18'
QUALIFY row_number() OVER (PARTITION BY path ORDER BY row_no) = 1 AND kind = 'number' AND TRY_CAST(text AS DOUBLE) = 0
