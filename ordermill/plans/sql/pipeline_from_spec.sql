WITH shop_orders AS (SELECT * FROM main.shop_orders WHERE status = 'completed')
SELECT * FROM ${product_figures}
