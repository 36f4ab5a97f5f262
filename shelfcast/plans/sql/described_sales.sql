SELECT
    sales.*,
    coalesce(nullif(family, ''), 'unknown') AS family,
    class,
    perishable,
    coalesce(nullif(city, ''), 'unknown') AS city,
    coalesce(nullif(state, ''), 'unknown') AS state,
    coalesce(nullif(type, ''), 'unknown') AS store_type,
    cluster,
    coalesce(transactions, 0) AS transactions,
    coalesce(holiday_flag, 0) AS holiday_flag,
    coalesce(transferred_holiday, 0) AS transferred_holiday,
    coalesce(holiday_event_count, 0) AS holiday_event_count,
    coalesce(local_holiday_count, 0) AS local_holiday_count,
    coalesce(regional_holiday_count, 0) AS regional_holiday_count,
    coalesce(national_holiday_count, 0) AS national_holiday_count
FROM cleaned_sales AS sales
LEFT JOIN products USING (item_nbr)
LEFT JOIN stores USING (store_nbr)
LEFT JOIN (SELECT DISTINCT * FROM store_traffic WHERE NOT isnan(transactions)) USING (date, store_nbr)
LEFT JOIN daily_holidays USING (date)
