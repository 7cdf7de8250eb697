SELECT item_id, CAST(CAST(quantity AS DECIMAL(19, 0)) * unit_price AS DECIMAL(21, 2)) AS line_total
FROM ${join_lines_products}
