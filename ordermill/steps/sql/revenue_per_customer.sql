SELECT customer_id, total_revenue FROM ${buyer_figures}
