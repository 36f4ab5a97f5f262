SELECT
    *,
    coalesce(
        unit_sales - greatest(rolling_mean_7 + rolling_std_7, 1.2 * rolling_mean_7 + 1) > 1e-9, false
    )::INT AS stockout_risk
FROM (
    SELECT
        id, date, store_nbr, item_nbr, unit_sales, onpromotion::INT AS promo_flag,
        merged.* EXCLUDE (id, date, store_nbr, item_nbr, unit_sales, onpromotion),
        calendar.* EXCLUDE (date, is_payday),
        lag_1,
        lag_7,
        CASE WHEN known_in_last_7 >= 2 THEN rolling_mean_7 ELSE lag_1 END AS rolling_mean_7,
        rolling_std_7
    FROM merged_sales AS merged
    JOIN calendar_features AS calendar USING (date)
    JOIN tree_history USING (id)
)
