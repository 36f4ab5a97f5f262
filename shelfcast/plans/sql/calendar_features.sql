SELECT DISTINCT
    date,
    (isodow(date) - 1)::INT AS day_of_week,
    weekofyear(date)::INT AS week_of_year,
    month(date)::INT AS month,
    day(date)::INT AS day_of_month,
    (day(date) = 1)::INT AS is_month_start,
    (day(date + 1) = 1)::INT AS is_month_end,
    (isodow(date) >= 6)::INT AS is_weekend,
    (day(date) = 15 OR day(date + 1) = 1)::INT AS is_payday
FROM daily_sales
