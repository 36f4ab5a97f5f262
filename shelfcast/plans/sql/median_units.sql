SELECT count(*) AS n_rows, count(unit_sales) AS n_values, median(unit_sales) AS median_units
FROM cleaned_sales
