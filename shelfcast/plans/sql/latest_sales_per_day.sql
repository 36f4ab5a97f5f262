SELECT
    *,
    count(*) OVER same_day AS n_versions,
    count(DISTINCT coalesce(unit_sales, -1)) OVER same_day > 1 AS restated
FROM cleaned_sales
WINDOW same_day AS (PARTITION BY date, store_nbr, item_nbr)
QUALIFY id = max(id) OVER same_day
