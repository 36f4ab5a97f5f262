SELECT * EXCLUDE (id, date, unit_sales, stockout_risk)
FROM features_tree
WHERE unit_sales IS NOT NULL AND id IN (SELECT id FROM split_by_series WHERE split_name = 'train')
