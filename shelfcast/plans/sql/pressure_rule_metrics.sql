SELECT
    rule_name,
    count(*) FILTER (guess = 1 AND stockout_risk = 1) AS tp,
    count(*) FILTER (guess = 1 AND stockout_risk = 0) AS fp,
    count(*) FILTER (guess = 0 AND stockout_risk = 1) AS fn,
    count(*) FILTER (guess = 0 AND stockout_risk = 0) AS tn,
    (tp + tn) / count(*) AS accuracy,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM (
    SELECT
        id, unit_sales, stockout_risk,
        0 AS never,
        promo_flag AS promotion,
        lag(stockout_risk, 1, 0) OVER (PARTITION BY store_nbr, item_nbr ORDER BY date, id) AS previous
    FROM features_tree
) UNPIVOT (guess FOR rule_name IN (never, promotion, previous))
WHERE unit_sales IS NOT NULL AND id IN (SELECT id FROM split_by_series WHERE split_name = 'holdout')
GROUP BY rule_name
