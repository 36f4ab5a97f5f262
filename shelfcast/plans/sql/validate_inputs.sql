SELECT
    'sales_null_units' AS check_name,
    count(*) AS rows_checked,
    count(*) FILTER (unit_sales IS NULL OR isnan(unit_sales)) AS rows_flagged
FROM daily_sales
UNION ALL
SELECT 'sales_negative_units', count(*), count(*) FILTER (unit_sales < 0) FROM daily_sales
UNION ALL
SELECT 'sales_null_promotion', count(*), count(*) - count(onpromotion) FROM daily_sales
UNION ALL
SELECT 'sales_repeated_key', count(*), count(*) - count(DISTINCT (date, store_nbr, item_nbr))
FROM daily_sales
UNION ALL
SELECT 'sales_unknown_item', count(*),
    (SELECT count(*) FROM daily_sales ANTI JOIN products USING (item_nbr))
FROM daily_sales
UNION ALL
SELECT 'sales_unknown_store', count(*),
    (SELECT count(*) FROM daily_sales ANTI JOIN stores USING (store_nbr))
FROM daily_sales
UNION ALL
SELECT 'sales_no_traffic', count(*),
    (SELECT count(*) FROM daily_sales ANTI JOIN store_traffic USING (date, store_nbr))
FROM daily_sales
UNION ALL
SELECT 'sales_no_oil', count(*), (SELECT count(*) FROM daily_sales ANTI JOIN oil_prices USING (date))
FROM daily_sales
UNION ALL
SELECT 'oil_null_price', count(*), count(*) FILTER (dcoilwtico IS NULL OR isnan(dcoilwtico))
FROM oil_prices
UNION ALL
SELECT 'traffic_null_count', count(*), count(*) FILTER (transactions IS NULL OR isnan(transactions))
FROM store_traffic
UNION ALL
SELECT 'traffic_repeated_key', count(*), count(*) - count(DISTINCT (date, store_nbr))
FROM store_traffic
UNION ALL
SELECT 'holiday_repeated_row', count(*),
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM holiday_events))
FROM holiday_events
