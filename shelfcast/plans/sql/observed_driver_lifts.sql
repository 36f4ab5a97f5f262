SELECT
    family,
    driver,
    count(*) FILTER (is_on = 1) AS rows_on,
    count(*) FILTER (is_on = 0) AS rows_off,
    sum(unit_sales * is_on) / nullif(sum(rolling_mean_28 * is_on), 0) AS index_on,
    sum(unit_sales * (1 - is_on)) / nullif(sum(rolling_mean_28 * (1 - is_on)), 0) AS index_off,
    index_on / nullif(index_off, 0) AS lift_ratio
FROM features_tree UNPIVOT (is_on FOR driver IN (promo_flag, holiday_flag, is_payday, is_weekend))
WHERE unit_sales IS NOT NULL AND id IN (SELECT id FROM tree_history WHERE earlier_rows >= 7)
GROUP BY family, driver
