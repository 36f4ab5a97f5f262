-- Amounts are snapped to steps of 2e-9 before rounding, so that near-halves count as halves.
SELECT
    store_nbr, item_nbr,
    round_even(round(average / 2e-9) / 5e6, 0) / 100 AS avg_daily_units,
    round_even(round(deviation / 2e-9) / 5e6, 0) / 100 AS demand_std,
    round_even(round(safety_stock / 2e-9) / 5e6, 0) / 100 AS recommended_safety_stock,
    round_even(round((2 * average + safety_stock) / 2e-9) / 5e6, 0) / 100 AS reorder_point
FROM (
    SELECT
        store_nbr, item_nbr,
        coalesce(avg(unit_sales), 0) AS average,
        greatest(stddev_samp(unit_sales), 1) AS deviation,
        greatest(2, 1.65 * deviation) AS safety_stock
    FROM cleaned_sales
    GROUP BY store_nbr, item_nbr
)
