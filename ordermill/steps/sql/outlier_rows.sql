SELECT customer_id, total_revenue FROM ${flagged_totals} WHERE is_outlier
