SELECT
    baseline,
    (SELECT count(*) FROM daily_sales) AS rows_used,
    count(*) AS holdout_rows,
    count(unit_sales) AS scored_rows,
    avg(abs(unit_sales - forecast)) AS mae,
    sqrt(avg(pow(ln(1 + unit_sales) - ln(1 + forecast), 2))) AS rmsle
FROM features_tree UNPIVOT INCLUDE NULLS (forecast FOR baseline IN (lag_1, lag_7, rolling_mean_7))
WHERE id IN (SELECT id FROM split_by_series WHERE split_name = 'holdout')
GROUP BY baseline
