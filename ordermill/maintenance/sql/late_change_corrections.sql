WITH corrected AS (WITH shop_orders AS ${orders_merge_changes} FROM ${buyer_figures})
SELECT customer_id, coalesce(published.total_orders, 0) AS old_orders,
       coalesce(corrected.total_orders, 0) AS new_orders,
       coalesce(published.total_revenue, 0) AS old_revenue,
       coalesce(corrected.total_revenue, 0) AS new_revenue,
       CAST(coalesce(corrected.revenue, 0) - coalesce(published.revenue, 0) AS DOUBLE) AS adjustment
FROM ${buyer_figures} AS published
FULL JOIN corrected USING (customer_id)
WHERE old_orders <> new_orders OR adjustment <> 0
