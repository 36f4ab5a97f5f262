SELECT
    id,
    split_name,
    COLUMNS(
        features.* EXCLUDE (
            id, date, store_nbr, item_nbr, unit_sales, stockout_risk,
            family, class, perishable, city, state, store_type, cluster
        )
    )::DOUBLE
FROM features_online AS features
JOIN (SELECT id, split_name FROM split_by_arrival) USING (id)
