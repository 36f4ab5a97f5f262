SELECT
    store_nbr,
    date_trunc('week', date)::DATE AS week_start,
    count(*) AS n_rows,
    count(*) FILTER (stockout_risk = 1) AS pressure_rows,
    avg(stockout_risk) AS pressure_rate,
    count(DISTINCT item_nbr) FILTER (stockout_risk = 1) AS pressured_items,
    sum(stockout_risk * (unit_sales - rolling_mean_7)) AS excess_units
FROM cleaned_sales
JOIN tree_history USING (id)
WHERE unit_sales IS NOT NULL
GROUP BY store_nbr, week_start
