SELECT
    feature,
    count(*) AS n_rows,
    max(abs(value)) AS max_abs,
    coalesce(nullif(max_abs, 0), 1) AS scale,
    min(id) AS first_id
FROM training_bags
GROUP BY feature
