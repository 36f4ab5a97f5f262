SELECT file_id, fields AS names
FROM delivered_lines
WHERE line_no = 1 AND list_bool_and([
    len([name FOR name IN fields IF name = needed]) = 1
    FOR needed IN ['id', 'date', 'store_nbr', 'item_nbr', 'unit_sales', 'onpromotion']
])
