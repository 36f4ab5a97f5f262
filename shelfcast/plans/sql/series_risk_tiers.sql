SELECT
    store_nbr,
    item_nbr,
    count(*)::INT AS n_recent,
    sum(stockout_risk)::INT AS pressure_rows,
    pressure_rows / n_recent AS pressure_share,
    CASE WHEN pressure_share >= 0.7 THEN 'high' WHEN pressure_share >= 0.4 THEN 'medium' ELSE 'low' END
        AS risk_tier
FROM (
    SELECT * FROM online_history
    QUALIFY row_number() OVER (PARTITION BY store_nbr, item_nbr ORDER BY id DESC) <= 7
)
GROUP BY store_nbr, item_nbr
