WITH shop_orders AS (SELECT * FROM main.shop_orders WHERE order_date > DATE '2000-01-01')
SELECT * FROM ${flagged_totals}
