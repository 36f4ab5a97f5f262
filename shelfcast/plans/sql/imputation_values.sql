SELECT feature, median(value) AS median_value, NULL AS mode_value, count(*) - count(value) AS missing_rows
FROM (SELECT COLUMNS(* EXCLUDE (family, city, state, store_type))::DOUBLE FROM tree_training_inputs)
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(*)))
GROUP BY feature
UNION ALL
SELECT feature, NULL, first(text ORDER BY n_rows DESC, text), 0
FROM tree_training_texts
GROUP BY feature
