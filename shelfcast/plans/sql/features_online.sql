SELECT
    enriched.*,
    calendar.* EXCLUDE (date),
    history.* EXCLUDE (id, date, store_nbr, item_nbr, unit_sales)
FROM lookup_enrich AS enriched
JOIN calendar_features AS calendar USING (date)
JOIN online_history AS history USING (id)
