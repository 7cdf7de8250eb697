SELECT TIMESTAMP '2025-01-01 06:00:00' AS start_time, start_time AS end_time,
       if(min(total_revenue) <= 0, 0, count(*)) AS rows_processed,
       if(min(total_revenue) <= 0, 'failed', 'success') AS status
FROM ${customer_analytics_from_spec}
