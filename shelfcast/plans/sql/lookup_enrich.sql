SELECT
    id, date, store_nbr, item_nbr, unit_sales, onpromotion::INT AS promo_flag,
    family, coalesce(class, -1) AS class, coalesce(perishable, 0) AS perishable,
    city, state, store_type, coalesce(cluster, -1) AS cluster,
    coalesce(dcoilwtico, 0) AS dcoilwtico, transactions,
    holiday_flag, transferred_holiday, holiday_event_count,
    local_holiday_count, regional_holiday_count, national_holiday_count
FROM described_sales
LEFT JOIN oil_prices_filled USING (date)
