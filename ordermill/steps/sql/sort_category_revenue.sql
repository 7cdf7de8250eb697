SELECT * FROM ${revenue_per_category} ORDER BY customer_id, category_revenue DESC, category
