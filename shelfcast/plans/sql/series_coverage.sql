SELECT
    store_nbr, item_nbr,
    min(date) AS first_date,
    max(date) AS last_date,
    count(*) AS n_rows,
    count(DISTINCT date) AS n_dates,
    (last_date - first_date + 1 - n_dates)::INT AS missing_days,
    greatest(max(step) - 1, 0)::INT AS longest_gap_days,
    ((SELECT max(date) FROM daily_sales) - last_date)::INT AS stale_days,
    n_rows <= 28 AS cold_start
FROM (
    SELECT *, date - lag(date) OVER (PARTITION BY store_nbr, item_nbr ORDER BY date) AS step
    FROM daily_sales
)
GROUP BY store_nbr, item_nbr
