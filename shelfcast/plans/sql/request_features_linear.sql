SELECT
    request_id, date, store_nbr, item_nbr, family, class, perishable, city, state, store_type, cluster,
    coalesce(request.dcoilwtico, profile.dcoilwtico, 0) AS dcoilwtico,
    coalesce(transactions, avg_transactions) AS transactions,
    holiday_flag, transferred_holiday, holiday_event_count,
    coalesce(local_holiday_count, 0) AS local_holiday_count,
    coalesce(regional_holiday_count, 0) AS regional_holiday_count,
    coalesce(national_holiday_count, 0) AS national_holiday_count,
    onpromotion::INT AS promo_flag,
    (isodow(date) - 1)::INT AS day_of_week,
    weekofyear(date)::INT AS week_of_year,
    month(date)::INT AS month,
    day(date)::INT AS day_of_month,
    (day(date) = 1)::INT AS is_month_start,
    (day(date + 1) = 1)::INT AS is_month_end,
    (isodow(date) >= 6)::INT AS is_weekend,
    (day(date) = 15 OR day(date + 1) = 1)::INT AS is_payday,
    lag_1, lag_7, lag_14, lag_28, diff_lag_1_7, rolling_mean_7, rolling_mean_14, rolling_mean_28,
    rolling_std_7, weekday_avg_sales, relative_momentum, current_inventory
FROM validate_requests AS request
JOIN profiles_online AS profile USING (store_nbr, item_nbr)
JOIN (SELECT DISTINCT request_id, COLUMNS('al_holiday_count') FROM forecast_requests) USING (request_id)
