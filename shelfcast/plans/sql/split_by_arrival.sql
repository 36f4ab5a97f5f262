SELECT
    id, date, store_nbr, item_nbr,
    row_number() OVER (ORDER BY id) AS row_position,
    CASE WHEN row_position <= 9 * count(*) OVER () // 10 THEN 'train' ELSE 'holdout' END AS split_name
FROM cleaned_sales
WHERE unit_sales IS NOT NULL
