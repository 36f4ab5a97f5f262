SELECT
    file_id, line_no::INT AS line_no, line,
    CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
        regexp_replace(field, '(?s)^"(.*)"$', '\1')
        FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] END AS fields
FROM (
    SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT file_id, regexp_split_to_array(content, '\r?\n') AS lines FROM sales_files)
)
WHERE line <> ''
