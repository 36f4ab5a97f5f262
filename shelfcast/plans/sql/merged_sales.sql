SELECT
    id, date, store_nbr, item_nbr, unit_sales, onpromotion,
    family, class, perishable, city, state, store_type, cluster, dcoilwtico, transactions,
    holiday_flag, transferred_holiday, holiday_event_count,
    local_holiday_count, regional_holiday_count, national_holiday_count
FROM described_sales
JOIN oil_by_sales_date USING (date)
