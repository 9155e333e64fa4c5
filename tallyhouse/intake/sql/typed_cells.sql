-- Every named cell of sheet_rows with each way of reading it.
WITH exploded AS (
    SELECT path, sheet, row_no, generate_subscripts(cells, 1)::INT AS col_no, unnest(cells) AS cell
    FROM sheet_rows
),
named AS (
    SELECT path, sheet, row_no, col_no, cell.header AS header, cell.kind AS kind, cell.text AS text,
           row_number() OVER (PARTITION BY path, sheet, row_no ORDER BY col_no) AS named_no,
           split_part(split_part(path, '/', -1), '.', 1) AS entity,
           (split_part(path, '/', -2) || '-1')::DATE AS period,
           CASE WHEN regexp_full_match(cell.text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN trim(cell.text) END AS digits,
           regexp_extract(cell.text, '(\d{4})\D(\d{1,2})\D(\d{1,2})', ['y', 'm', 'd']) AS ymd
    FROM exploded
    WHERE NOT starts_with(cell.header, 'Unnamed')
)
SELECT * EXCLUDE (digits, ymd),
       TRY_CAST(digits AS DECIMAL(20, 4)) AS as_money,
       CASE WHEN TRY_CAST(digits AS DECIMAL(38, 18)) % 1 = 0
            THEN TRY_CAST(digits::DECIMAL(38, 18) AS BIGINT) END AS as_count,
       CASE WHEN regexp_full_match(text, '(\d{4}/\d\d?/\d\d?|\d{4}-\d\d?-\d\d?)( \d\d:\d\d:\d\d)?')
            THEN try_strptime(replace(text, '/', '-'), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END AS as_timestamp,
       try_strptime(concat_ws('-', ymd.y, ymd.m, ymd.d), '%Y-%m-%d')::DATE AS as_loose_date
FROM named
