SELECT
    id, date, store_nbr, item_nbr, unit_sales,
    coalesce(lag(unit_sales, 1) OVER series, 0) AS lag_1,
    coalesce(lag(unit_sales, 7) OVER series, lag_1) AS lag_7,
    coalesce(lag(unit_sales, 14) OVER series, lag_1) AS lag_14,
    coalesce(lag(unit_sales, 28) OVER series, lag_1) AS lag_28,
    lag_1 - lag_7 AS diff_lag_1_7,
    coalesce(avg(unit_sales) OVER last_7, 0) AS rolling_mean_7,
    coalesce(avg(unit_sales) OVER last_14, 0) AS rolling_mean_14,
    coalesce(avg(unit_sales) OVER last_28, 0) AS rolling_mean_28,
    coalesce(stddev_pop(unit_sales) OVER last_7, 0) AS rolling_std_7,
    coalesce(avg(unit_sales) OVER same_weekday, rolling_mean_7) AS weekday_avg_sales,
    lag_1 / (rolling_mean_7 + 0.00001) AS relative_momentum,
    coalesce(
        unit_sales - greatest(rolling_mean_7 + rolling_std_7, 1.2 * rolling_mean_7 + 1) > 1e-9, false
    )::INT AS stockout_risk
FROM cleaned_sales
WHERE unit_sales IS NOT NULL
WINDOW
    series AS (PARTITION BY store_nbr, item_nbr ORDER BY id),
    last_7 AS (series ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
    last_14 AS (series ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING),
    last_28 AS (series ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING),
    same_weekday AS (
        PARTITION BY store_nbr, item_nbr, isodow(date) ORDER BY id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
