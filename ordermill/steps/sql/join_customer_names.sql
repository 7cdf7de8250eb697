SELECT * EXCLUDE top_category FROM ${customer_analytics}
