WITH shop_orders AS ${scan_incremental}
SELECT * FROM ${flagged_totals}
