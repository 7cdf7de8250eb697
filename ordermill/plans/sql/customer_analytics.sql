SELECT customer_id, customer_name, total_orders, total_revenue, avg_order_value, top_category
FROM ${buyer_figures}
JOIN customers USING (customer_id)
