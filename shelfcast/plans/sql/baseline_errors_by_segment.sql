SELECT
    dimension,
    segment,
    count(*) AS n_rows,
    avg(unit_sales) AS mean_units,
    avg(abs(unit_sales - lag_1)) AS lag1_mae,
    avg(abs(unit_sales - lag_7)) AS lag7_mae,
    avg(abs(unit_sales - rolling_mean_7)) AS roll7_mae
FROM (
    SELECT
        unit_sales, lag_1, lag_7, rolling_mean_7,
        COLUMNS(['family', 'city', 'store_type', 'store_nbr', 'promo_flag', 'day_of_week'])::TEXT
    FROM features_tree
) UNPIVOT (segment FOR dimension IN (family, city, store_type, store_nbr, promo_flag, day_of_week))
WHERE unit_sales IS NOT NULL
GROUP BY dimension, segment
