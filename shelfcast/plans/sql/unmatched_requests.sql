SELECT DISTINCT
    request_id, store_nbr, item_nbr,
    CASE
        WHEN store_nbr NOT IN (SELECT store_nbr FROM daily_sales) THEN 'store_never_sold'
        WHEN item_nbr NOT IN (SELECT item_nbr FROM daily_sales) THEN 'item_never_sold'
        WHEN (store_nbr, item_nbr) NOT IN (SELECT (store_nbr, item_nbr) FROM daily_sales)
            THEN 'not_in_assortment'
        ELSE 'no_known_units'
    END AS reason
FROM forecast_requests
ANTI JOIN (SELECT * FROM cleaned_sales WHERE unit_sales IS NOT NULL) USING (store_nbr, item_nbr)
