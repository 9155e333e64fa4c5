-- Every file with its status, and for workbooks the job that loads them.
WITH checked AS (
    SELECT path, octet_length(content) AS size_bytes, split_part(path, '/', -1) AS name,
           CASE WHEN NOT regexp_full_match(split_part(path, '/', -2), '\d{4}-([1-9]|1[012])') THEN 'other_folder'
                WHEN NOT ends_with(name, 'xlsx') THEN 'not_xlsx'
                WHEN contains(name, '~$') THEN 'lock_file'
                ELSE 'workbook' END AS status
    FROM workbook_files
)
SELECT path, status,
       CASE WHEN status = 'workbook' THEN split_part(name, '.', 1) END AS entity,
       CASE WHEN status = 'workbook' THEN TRY_CAST(split_part(path, '/', -2) || '-1' AS DATE) END AS period,
       CASE WHEN period < DATE '2022-03-01' THEN 'history'
            WHEN period = DATE '2022-03-01' THEN 'monthly'
            WHEN period <= DATE '2022-05-01' THEN 'daily' END AS load_job,
       size_bytes
FROM checked
