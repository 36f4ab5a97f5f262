SELECT
    file_id,
    line_no,
    try_cast(id_text AS BIGINT) AS id,
    try_cast(date_text AS DATE) AS date,
    try_cast(store_text AS BIGINT) AS store_nbr,
    try_cast(item_text AS BIGINT) AS item_nbr,
    CASE WHEN units_text NOT IN ('', 'NaN') THEN greatest(try_cast(units_text AS DOUBLE), 0) END
        AS unit_sales,
    lower(promotion_text) = 'true' AS onpromotion
FROM (
    SELECT
        file_id,
        line_no,
        fields[list_position(names, 'id')] AS id_text,
        fields[list_position(names, 'date')] AS date_text,
        fields[list_position(names, 'store_nbr')] AS store_text,
        fields[list_position(names, 'item_nbr')] AS item_text,
        fields[list_position(names, 'unit_sales')] AS units_text,
        fields[list_position(names, 'onpromotion')] AS promotion_text
    FROM delivered_lines
    JOIN usable_headers USING (file_id)
    WHERE line_no > 1 AND len(fields) = len(names)
)
WHERE regexp_full_match(id_text || store_text || item_text, '[0-9]+')
    AND id IS NOT NULL AND store_nbr IS NOT NULL AND item_nbr IS NOT NULL
    AND regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND date >= DATE '0001-01-01'
    AND regexp_full_match(units_text, '|NaN|-?[0-9]+(\.[0-9]+)?')
    AND lower(promotion_text) IN ('', 'true', 'false')
