SELECT customer_id, total_orders, total_revenue, avg_order_value, top_category, last_order_date
FROM ${buyer_figures}
