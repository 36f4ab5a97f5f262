SELECT
    id, date, store_nbr, item_nbr,
    max(date) OVER (
        PARTITION BY store_nbr, item_nbr ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS newest_date,
    (newest_date - date)::INT AS days_behind,
    CASE WHEN days_behind = 0 THEN 'same_day' ELSE 'late' END AS arrival_kind
FROM daily_sales
QUALIFY date <= newest_date
