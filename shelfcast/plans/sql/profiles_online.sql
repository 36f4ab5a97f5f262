SELECT
    store_nbr, item_nbr, family, class, perishable, city, state, store_type, cluster,
    lag_1, lag_7, lag_14, lag_28, diff_lag_1_7, rolling_mean_7, rolling_mean_14, rolling_mean_28,
    rolling_std_7, weekday_avg_sales, relative_momentum, dcoilwtico,
    coalesce(avg(unit_sales) OVER series, 0) AS avg_daily_units,
    coalesce(stddev_pop(unit_sales) OVER series, 0) AS demand_std,
    avg(promo_flag) OVER series AS promo_rate,
    avg(transactions) OVER series AS avg_transactions
FROM features_online
WINDOW series AS (PARTITION BY store_nbr, item_nbr)
QUALIFY row_number() OVER (series ORDER BY id DESC) = 1
