SELECT id, split_name, COLUMNS(* EXCLUDE (id, split_name, stockout_risk))::DOUBLE, stockout_risk
FROM (
    SELECT
        id, split_name, stockout_risk, store_nbr, item_nbr,
        coalesce((SELECT code FROM tree_training_texts WHERE feature = 'family' AND text = family), -1)
            AS family,
        coalesce(class, (SELECT median(class) FROM tree_training_inputs), 0) AS class,
        coalesce(perishable, (SELECT median(perishable) FROM tree_training_inputs), 0) AS perishable,
        coalesce((SELECT code FROM tree_training_texts WHERE feature = 'city' AND text = city), -1)
            AS city,
        coalesce((SELECT code FROM tree_training_texts WHERE feature = 'state' AND text = state), -1)
            AS state,
        coalesce((SELECT code FROM tree_training_texts WHERE feature = 'store_type' AND text = store_type), -1)
            AS store_type,
        coalesce(cluster, (SELECT median(cluster) FROM tree_training_inputs), 0) AS cluster,
        coalesce(dcoilwtico, (SELECT median(dcoilwtico) FROM tree_training_inputs), 0) AS dcoilwtico,
        transactions,
        holiday_flag, transferred_holiday, holiday_event_count,
        local_holiday_count, regional_holiday_count, national_holiday_count, promo_flag,
        day_of_week, week_of_year, month, day_of_month,
        is_month_start, is_month_end, is_weekend, is_payday,
        lag_1, lag_7, lag_14, lag_28, diff_lag_1_7, rolling_mean_7, rolling_mean_14, rolling_mean_28,
        rolling_std_7, weekday_avg_sales, relative_momentum,
        ln(1 + unit_sales) AS log_units
    FROM features_tree
    JOIN (SELECT id, split_name FROM split_by_series) USING (id)
)
