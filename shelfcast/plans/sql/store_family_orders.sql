SELECT *, order_qty / nullif(sum(order_qty) OVER (PARTITION BY store_nbr), 0) AS store_share
FROM (
    SELECT
        store_nbr,
        coalesce(nullif(family, ''), 'unknown') AS family,
        count(*) AS n_items,
        count(*) FILTER (recommended_order_qty > 0) AS items_to_order,
        sum(recommended_order_qty) AS order_qty,
        coalesce(sum(recommended_order_qty) FILTER (perishable = 1), 0) AS perishable_order_qty
    FROM default_order_plan
    LEFT JOIN products USING (item_nbr)
    GROUP BY ALL
)
