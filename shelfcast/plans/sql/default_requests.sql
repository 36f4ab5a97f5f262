SELECT
    store_nbr, item_nbr,
    (SELECT max(date) FROM daily_sales) + 1 AS date,
    false AS onpromotion,
    least(1200, greatest(800, avg_transactions)) AS transactions,
    least(80, greatest(60, coalesce(dcoilwtico, 70))) AS dcoilwtico,
    0 AS holiday_flag,
    0 AS transferred_holiday,
    0 AS holiday_event_count,
    least(150, greatest(50, 2 * avg_daily_units)) AS current_inventory
FROM profiles_tree
