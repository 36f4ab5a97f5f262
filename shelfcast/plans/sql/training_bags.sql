SELECT id, unnest(tokens) AS feature, 1::DOUBLE AS value
FROM feature_tokens
JOIN split_by_arrival USING (id)
WHERE split_name = 'train'
UNION ALL
SELECT id, feature, value
FROM online_measures UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (id, split_name))))
WHERE split_name = 'train'
