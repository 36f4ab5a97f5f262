-- Amounts are snapped to steps of 2e-9 before rounding, so that near-halves count as halves.
WITH dated AS (
    SELECT *, (max(date) OVER () - date) // 2 AS period FROM described_sales
), points AS (
    SELECT
        store_nbr, item_nbr, family,
        2 * coalesce(avg(unit_sales), 0) + greatest(2, 1.65 * stddev_samp(unit_sales)) AS unrounded,
        round_even(round(unrounded / 2e-9) / 5e6, 0) / 100 AS reorder_point
    FROM dated
    WHERE period >= 14
    GROUP BY store_nbr, item_nbr, family
), demand AS (
    SELECT store_nbr, item_nbr, sum(unit_sales) AS units
    FROM dated
    WHERE period < 14
    GROUP BY store_nbr, item_nbr, period
)
SELECT
    family,
    count(DISTINCT (store_nbr, item_nbr)) AS n_series,
    count(*) FILTER (units - reorder_point > 1e-9) AS short_periods,
    coalesce(sum(units - reorder_point) FILTER (units - reorder_point > 1e-9), 0) AS short_units,
    1 - short_periods / (14 * n_series) AS service_level
FROM points
LEFT JOIN demand USING (store_nbr, item_nbr)
GROUP BY family
