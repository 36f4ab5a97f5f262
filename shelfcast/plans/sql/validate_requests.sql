SELECT
    *,
    CASE
        WHEN (store_nbr, item_nbr) NOT IN (SELECT (store_nbr, item_nbr) FROM daily_sales)
            THEN 'no_profile'
        WHEN holiday_flag NOT IN (0, 1) OR transferred_holiday NOT IN (0, 1) THEN 'bad_flag'
        WHEN transactions < 0 OR dcoilwtico < 0 OR holiday_event_count < 0 OR current_inventory < 0
            THEN 'negative_value'
        ELSE 'ok'
    END AS status
FROM (
    SELECT DISTINCT
        request_id, store_nbr, item_nbr,
        coalesce(date, requested_at::DATE) AS date,
        coalesce(onpromotion, false) AS onpromotion,
        CASE WHEN NOT isnan(transactions) THEN transactions END AS transactions,
        CASE WHEN NOT isnan(dcoilwtico) THEN dcoilwtico END AS dcoilwtico,
        coalesce(holiday_flag, 0) AS holiday_flag,
        coalesce(transferred_holiday, 0) AS transferred_holiday,
        coalesce(holiday_event_count, 0) AS holiday_event_count,
        if(NOT isnan(current_inventory), current_inventory, 0) AS current_inventory
    FROM forecast_requests
)
