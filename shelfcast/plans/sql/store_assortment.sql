SELECT store_nbr, count(DISTINCT item_nbr) AS n_items, list_sort(list(DISTINCT item_nbr)) AS item_nbrs
FROM daily_sales
GROUP BY store_nbr
