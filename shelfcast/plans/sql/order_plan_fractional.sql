-- Amounts are snapped to steps of 2e-9 before rounding, so that near-halves count as halves.
SELECT
    request_id, store_nbr, item_nbr, current_inventory,
    round_even(round(avg_daily_units / 2e-9) / 5e6, 0) / 100 AS avg_daily_units,
    round_even(round(deviation / 2e-9) / 5e6, 0) / 100 AS demand_std,
    round_even(round(safety_stock / 2e-9) / 5e6, 0) / 100 AS recommended_safety_stock,
    round_even(round(target / 2e-9) / 5e6, 0) / 100 AS reorder_point,
    round_even(round(demand / 2e-9) / 5e6, 0) / 100 AS predicted_unit_sales,
    round_even(round(shortfall / 2e-9) / 5e6, 0) / 100 AS recommended_order_qty,
    round_even(round((current_inventory - demand) / 2e-9) / 5e6, 0) / 100 AS projected_inventory_gap
FROM (
    SELECT
        request_id, store_nbr, item_nbr, current_inventory, avg_daily_units,
        rolling_mean_7 AS demand,
        greatest(1, demand_std) AS deviation,
        greatest(2, 1.65 * deviation) AS safety_stock,
        2 * avg_daily_units + safety_stock AS target,
        greatest(0, target + demand - current_inventory) AS shortfall
    FROM validate_requests
    JOIN profiles_online USING (store_nbr, item_nbr)
)
