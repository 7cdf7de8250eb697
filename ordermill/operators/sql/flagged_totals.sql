-- The narrow flagged summary of known customers.
SELECT customer_id, total_orders, total_revenue, is_outlier, customer_name
FROM ${buyer_figures}
JOIN customers USING (customer_id)
