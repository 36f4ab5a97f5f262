SELECT
    CASE WHEN demand > 0 THEN pow(10, floor(log10(demand))) ELSE 0 END::BIGINT AS demand_from,
    count(*) AS n_rows,
    avg((unit_sales < round(0.8 * demand))::INT) AS share_below,
    avg((unit_sales BETWEEN round(0.8 * demand) AND round(1.2 * demand))::INT) AS share_within,
    avg((unit_sales > round(1.2 * demand))::INT) AS share_above
FROM (
    SELECT unit_sales, round_even(round(rolling_mean_7 / 2e-9) / 5e8, 0) AS demand
    FROM cleaned_sales
    JOIN tree_history USING (id)
    WHERE unit_sales IS NOT NULL
)
GROUP BY demand_from
