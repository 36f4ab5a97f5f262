-- Amounts are snapped to steps of 2e-9 before rounding, so that near-halves count as halves.
WITH ratios AS (
    SELECT
        request_id, promo_flag, holiday_flag,
        transactions / greatest(avg_transactions, 1) AS traffic,
        greatest(request.weekday_avg_sales, 1) / greatest(avg_daily_units, 1) AS weekday,
        coalesce(request.relative_momentum, 1) AS momentum
    FROM request_features_tree AS request
    JOIN profiles_tree USING (store_nbr, item_nbr)
), effects (request_id, ordinal, driver, percent, above_normal) AS (
    SELECT request_id, 1, 'Promotion', 35 * promo_flag, promo_flag = 1 FROM ratios
    UNION ALL
    SELECT request_id, 2, 'Store traffic', 25 * (traffic - 1), traffic - 1.05 > 1e-9 FROM ratios
    UNION ALL
    SELECT request_id, 3, 'Day-of-week pattern', 20 * (weekday - 1), weekday - 1.05 > 1e-9 FROM ratios
    UNION ALL
    SELECT request_id, 4, 'Holiday effect', 12 * holiday_flag, holiday_flag = 1 FROM ratios
    UNION ALL
    SELECT request_id, 5, 'Recent momentum', 15 * (momentum - 1), momentum - 1.02 > 1e-9 FROM ratios
)
SELECT
    request_id, ordinal, driver,
    round_even(round(percent / 2e-9) / 5e7, 0) / 10 + 0 AS effect,
    above_normal
FROM effects
