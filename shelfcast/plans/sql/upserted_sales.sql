SELECT *, NULL::BIGINT AS source_file_id, 'kept' AS change_kind
FROM cleaned_sales
ANTI JOIN newest_delivered_sales USING (id)
UNION ALL
SELECT
    * EXCLUDE (line_no, n_versions),
    CASE WHEN id IN (SELECT id FROM daily_sales) THEN 'updated' ELSE 'inserted' END
FROM newest_delivered_sales
