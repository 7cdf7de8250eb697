WITH shop_orders AS ${scan_incremental}
SELECT * EXCLUDE outlier_count FROM ${report_configured}
