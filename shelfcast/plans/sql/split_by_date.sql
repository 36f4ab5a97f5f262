SELECT
    id, date, store_nbr, item_nbr,
    row_number() OVER (ORDER BY date, id) AS row_position,
    CASE WHEN row_position <= 4 * count(*) OVER () // 5 THEN 'train' ELSE 'holdout' END AS split_name
FROM daily_sales
