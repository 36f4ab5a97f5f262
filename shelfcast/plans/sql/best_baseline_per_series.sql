SELECT
    store_nbr,
    item_nbr,
    count(*) AS scored_rows,
    avg(abs(unit_sales - lag_1)) AS lag1_mae,
    avg(abs(unit_sales - lag_7)) AS lag7_mae,
    avg(abs(unit_sales - rolling_mean_7)) AS roll7_mae,
    avg(abs(unit_sales - weekday_avg_sales)) AS weekday_mae,
    CASE
        WHEN lag1_mae - least(lag7_mae, roll7_mae, weekday_mae) <= 1e-9 THEN 'lag_1'
        WHEN lag7_mae - least(roll7_mae, weekday_mae) <= 1e-9 THEN 'lag_7'
        WHEN roll7_mae - weekday_mae <= 1e-9 THEN 'rolling_mean_7'
        ELSE 'weekday_avg_sales'
    END AS best_baseline
FROM cleaned_sales
JOIN tree_history USING (id)
WHERE unit_sales IS NOT NULL AND earlier_rows >= 7
GROUP BY store_nbr, item_nbr
