SELECT
    file_id,
    CASE
        WHEN coalesce(content, '') = '' THEN 'empty'
        WHEN file_id NOT IN (SELECT file_id FROM usable_headers) THEN 'bad_header'
        ELSE 'ok'
    END AS file_status,
    coalesce(lines, 0) AS data_lines,
    coalesce(accepted, 0) AS accepted_lines,
    data_lines - accepted_lines AS rejected_lines,
    first_date,
    last_date,
    CASE WHEN content <> '' THEN nullif(min(file_id) OVER (PARTITION BY content), file_id) END AS copy_of
FROM sales_files
LEFT JOIN (
    SELECT file_id, count(*) AS lines FROM delivered_lines WHERE line_no > 1 GROUP BY file_id
) USING (file_id)
LEFT JOIN (
    SELECT file_id, count(*) AS accepted, min(date) AS first_date, max(date) AS last_date
    FROM accepted_sales_lines
    GROUP BY file_id
) USING (file_id)
