SELECT * FROM ${customer_analytics}
