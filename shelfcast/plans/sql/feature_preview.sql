SELECT
    row_number() OVER (ORDER BY id)::INT AS row_position,
    store_nbr, item_nbr, family, class, perishable, city, state, store_type, cluster,
    dcoilwtico, transactions,
    holiday_flag, transferred_holiday, holiday_event_count,
    local_holiday_count, regional_holiday_count, national_holiday_count, promo_flag,
    day_of_week, week_of_year, month, day_of_month,
    is_month_start, is_month_end, is_weekend, is_payday,
    lag_1, lag_7, lag_14, lag_28, diff_lag_1_7, rolling_mean_7, rolling_mean_14, rolling_mean_28,
    rolling_std_7, weekday_avg_sales, relative_momentum,
    unit_sales, stockout_risk
FROM features_online
QUALIFY row_position <= 2000
