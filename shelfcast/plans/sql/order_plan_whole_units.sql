-- Amounts are snapped to steps of 2e-9 before rounding, so that near-halves count as halves.
SELECT
    request_id, store_nbr, item_nbr, current_inventory,
    levels.* EXCLUDE (store_nbr, item_nbr),
    round_even(round(rolling_mean_7 / 2e-9) / 5e8, 0)::BIGINT AS predicted_demand,
    round(0.8 * predicted_demand)::BIGINT AS demand_range_low,
    round(1.2 * predicted_demand)::BIGINT AS demand_range_high,
    round_even(
        round(greatest(0, reorder_point + predicted_demand - current_inventory) / 2e-9) / 5e6, 0
    ) / 100 AS recommended_order_qty,
    round_even(round((current_inventory - predicted_demand) / 2e-9) / 5e6, 0) / 100
        AS projected_ending_inventory,
    predicted_demand / greatest(current_inventory, 1) AS stock_pressure,
    CASE
        WHEN stock_pressure > 0.7 THEN 'Restock needed'
        WHEN stock_pressure >= 0.3 THEN 'Watch'
        ELSE 'Safe'
    END AS status,
    CASE
        WHEN stock_pressure > 0.7 THEN 'Urgent restock required'
        WHEN stock_pressure >= 0.3 THEN 'Monitor inventory'
        ELSE 'Stock sufficient'
    END AS advice
FROM request_features_tree
JOIN reorder_points AS levels USING (store_nbr, item_nbr)
