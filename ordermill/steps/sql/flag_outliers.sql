SELECT customer_id, total_revenue, is_outlier FROM ${buyer_figures}
