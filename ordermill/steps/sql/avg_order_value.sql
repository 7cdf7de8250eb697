SELECT customer_id, avg_order_value FROM ${buyer_figures}
