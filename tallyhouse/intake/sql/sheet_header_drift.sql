-- Where each header occurs and what its cells hold.
SELECT sheet, header,
       count(DISTINCT path) AS files,
       (SELECT count(DISTINCT path) FROM sheet_rows WHERE sheet_rows.sheet = c.sheet) AS sheet_files,
       min(period) AS first_period, max(period) AS last_period,
       min(col_no) AS min_position, max(col_no) AS max_position,
       count(*) FILTER (kind = 'number') AS number_cells,
       count(*) FILTER (kind = 'text') AS text_cells,
       count(*) FILTER (kind = 'date') AS date_cells,
       count(*) FILTER (kind = 'blank') AS blank_cells
FROM ${typed_cells} AS c
WHERE sheet <> '日报'
GROUP BY sheet, header
