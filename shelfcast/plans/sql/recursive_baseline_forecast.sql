WITH RECURSIVE steps AS (
    SELECT store_nbr, item_nbr, 0 AS step, list(unit_sales ORDER BY date DESC, id DESC)[:7] AS units
    FROM cleaned_sales
    WHERE unit_sales IS NOT NULL
    GROUP BY store_nbr, item_nbr
    UNION ALL
    SELECT store_nbr, item_nbr, step + 1, list_prepend(list_avg(units), units)[:7]
    FROM steps
    WHERE step < 7
)
SELECT
    store_nbr, item_nbr, step,
    (SELECT max(date) FROM daily_sales) + step AS date,
    units[1] AS forecast,
    sum(units[1]) OVER (PARTITION BY store_nbr, item_nbr ORDER BY step) AS cumulative_forecast
FROM steps
WHERE step > 0
