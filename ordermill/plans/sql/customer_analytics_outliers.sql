SELECT customer_id, total_orders, total_revenue, avg_order_value, is_outlier, top_category,
       customer_name
FROM ${buyer_figures}
JOIN customers USING (customer_id)
