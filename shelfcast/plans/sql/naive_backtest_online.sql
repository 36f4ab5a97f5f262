SELECT
    (SELECT count(*) FROM online_history) AS rows_used,
    count(*) AS holdout_rows,
    avg(abs(unit_sales - lag_1)) AS mae,
    sqrt(avg(pow(ln(1 + unit_sales) - ln(1 + lag_1), 2))) AS rmsle,
    avg(lag_1 - unit_sales) AS bias
FROM online_history
JOIN split_by_arrival USING (id)
WHERE split_name = 'holdout'
