SELECT customer_id, total_orders, total_revenue, top_category FROM ${buyer_figures}
