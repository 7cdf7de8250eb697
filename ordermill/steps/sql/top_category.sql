SELECT customer_id, top_category FROM ${buyer_figures}
