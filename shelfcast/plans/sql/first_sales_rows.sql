SELECT row_number() OVER (ORDER BY id) AS row_position, *
FROM cleaned_sales
QUALIFY row_position <= 300000
