WITH refresh AS ${customer_analytics_outliers},
delta AS ${customer_analytics_incremental}
SELECT * FROM refresh WHERE NOT EXISTS (FROM refresh WHERE total_revenue <= 0)
UNION ALL BY NAME
SELECT * FROM delta WHERE NOT EXISTS (FROM delta WHERE total_revenue <= 0)
