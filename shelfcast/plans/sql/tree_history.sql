SELECT
    id,
    row_number() OVER series - 1 AS earlier_rows,
    count(unit_sales) OVER last_7 AS known_in_last_7,
    coalesce(lag(unit_sales, 1) OVER series, fill) AS lag_1,
    coalesce(lag(unit_sales, 7) OVER series, fill) AS lag_7,
    coalesce(lag(unit_sales, 14) OVER series, fill) AS lag_14,
    coalesce(lag(unit_sales, 28) OVER series, fill) AS lag_28,
    coalesce(lag(unit_sales, 1) OVER series - lag(unit_sales, 7) OVER series, 0) AS diff_lag_1_7,
    CASE WHEN count(unit_sales) OVER last_7 >= 2 THEN avg(unit_sales) OVER last_7 ELSE fill END
        AS rolling_mean_7,
    CASE WHEN count(unit_sales) OVER last_14 >= 2 THEN avg(unit_sales) OVER last_14 ELSE fill END
        AS rolling_mean_14,
    CASE WHEN count(unit_sales) OVER last_28 >= 2 THEN avg(unit_sales) OVER last_28 ELSE fill END
        AS rolling_mean_28,
    coalesce(stddev_samp(unit_sales) OVER last_7, 0) AS rolling_std_7,
    coalesce(avg(unit_sales) OVER same_weekday, rolling_mean_7) AS weekday_avg_sales,
    lag_1 / (rolling_mean_7 + 0.00001) AS relative_momentum,
    coalesce(
        unit_sales - greatest(rolling_mean_7 + rolling_std_7, 1.2 * rolling_mean_7 + 1) > 1e-9, false
    )::INT AS stockout_risk
FROM (SELECT *, (SELECT median(unit_sales) FROM cleaned_sales) AS fill FROM cleaned_sales)
WINDOW
    series AS (PARTITION BY store_nbr, item_nbr ORDER BY date, id),
    last_7 AS (series ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
    last_14 AS (series ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING),
    last_28 AS (series ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING),
    same_weekday AS (
        PARTITION BY store_nbr, item_nbr, isodow(date) ORDER BY date, id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
