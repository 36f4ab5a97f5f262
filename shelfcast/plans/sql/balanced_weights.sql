SELECT
    *,
    count(*) OVER (PARTITION BY chunk)
        / count(DISTINCT stockout_risk) OVER (PARTITION BY chunk)
        / count(*) OVER (PARTITION BY chunk, stockout_risk) AS weight
FROM (
    SELECT id, (row_position - 1) // 100000 AS chunk, stockout_risk
    FROM online_history
    JOIN split_by_arrival USING (id)
    WHERE split_name = 'train'
)
