SELECT
    store_nbr,
    row_number() OVER (PARTITION BY store_nbr ORDER BY stock_pressure DESC, item_nbr)::INT
        AS urgency_rank,
    item_nbr, request_id, current_inventory, predicted_demand, stock_pressure, recommended_order_qty
FROM (
    SELECT *
    FROM order_plan_whole_units
    JOIN (SELECT DISTINCT request_id, requested_at FROM forecast_requests) USING (request_id)
    QUALIFY row_number() OVER (
        PARTITION BY store_nbr, item_nbr ORDER BY requested_at DESC, request_id DESC
    ) = 1
)
WHERE status = 'Restock needed'
QUALIFY urgency_rank <= 20
