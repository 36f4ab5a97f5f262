SELECT
    date,
    (count(*) FILTER (type IN ('Holiday', 'Additional', 'Bridge', 'Event')) > 0)::INT AS holiday_flag,
    (count(*) FILTER (transferred) > 0)::INT AS transferred_holiday,
    count(nullif(description, ''))::INT AS holiday_event_count,
    count(*) FILTER (locale = 'Local')::INT AS local_holiday_count,
    count(*) FILTER (locale = 'Regional')::INT AS regional_holiday_count,
    count(*) FILTER (locale = 'National')::INT AS national_holiday_count
FROM holiday_events
GROUP BY date
