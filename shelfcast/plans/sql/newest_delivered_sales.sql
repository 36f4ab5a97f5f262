SELECT * EXCLUDE (file_id, line_no), file_id, line_no, count(*) OVER (PARTITION BY id) AS n_versions
FROM accepted_sales_lines
QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_id DESC, line_no DESC) = 1
