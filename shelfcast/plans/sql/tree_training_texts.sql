SELECT
    feature,
    text,
    count(*) AS n_rows,
    row_number() OVER (PARTITION BY feature ORDER BY text) - 1 AS code
FROM tree_training_inputs UNPIVOT (text FOR feature IN (family, city, state, store_type))
GROUP BY feature, text
