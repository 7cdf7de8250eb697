SELECT * FROM ${product_figures}
UNION ALL BY NAME
(WITH shop_orders AS ${scan_incremental} SELECT product_id, total_revenue FROM ${product_figures})
