SELECT
    asked.store_nbr,
    requested_at::DATE AS request_day,
    count(*) AS n_requests,
    count(*) FILTER (status IS NULL) AS n_refused,
    count(*) FILTER (status = 'Restock needed') AS n_restock,
    count(*) FILTER (status = 'Watch') AS n_watch,
    count(*) FILTER (status = 'Safe') AS n_safe,
    coalesce(sum(recommended_order_qty), 0) AS order_qty
FROM (SELECT DISTINCT request_id, requested_at, store_nbr FROM forecast_requests) AS asked
LEFT JOIN order_plan_whole_units USING (request_id)
GROUP BY ALL
