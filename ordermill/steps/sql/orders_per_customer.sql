SELECT customer_id, total_orders FROM ${buyer_figures}
