SELECT
    id, date, store_nbr, item_nbr,
    CASE WHEN isnan(unit_sales) THEN NULL WHEN unit_sales < 0 THEN 0 ELSE unit_sales END AS unit_sales,
    coalesce(onpromotion, false) AS onpromotion
FROM daily_sales
