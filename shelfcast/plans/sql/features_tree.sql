SELECT
    id, date, store_nbr, item_nbr, unit_sales, onpromotion::INT AS promo_flag,
    merged.* EXCLUDE (id, date, store_nbr, item_nbr, unit_sales, onpromotion),
    calendar.* EXCLUDE (date),
    history.* EXCLUDE (id, earlier_rows, known_in_last_7)
FROM merged_sales AS merged
JOIN calendar_features AS calendar USING (date)
JOIN tree_history AS history USING (id)
