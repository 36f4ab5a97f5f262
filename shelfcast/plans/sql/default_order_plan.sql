-- Amounts are snapped to steps of 2e-9 before rounding, so that near-halves count as halves.
SELECT
    store_nbr, item_nbr,
    round_even(round(demand / 2e-9) / 5e6, 0) / 100 AS predicted_unit_sales,
    round_even(round(inventory / 2e-9) / 5e6, 0) / 100 AS current_inventory,
    round_even(round(target / 2e-9) / 5e6, 0) / 100 AS reorder_point,
    round_even(round(shortfall / 2e-9) / 5e6, 0) / 100 AS recommended_order_qty,
    round_even(round((inventory - demand) / 2e-9) / 5e6, 0) / 100 AS projected_inventory_gap
FROM (
    SELECT
        store_nbr, item_nbr,
        rolling_mean_7 AS demand,
        least(150, greatest(50, 2 * avg_daily_units)) AS inventory,
        2 * avg_daily_units + greatest(2, 1.65 * greatest(1, demand_std)) AS target,
        greatest(0, target + demand - inventory) AS shortfall
    FROM profiles_tree
)
