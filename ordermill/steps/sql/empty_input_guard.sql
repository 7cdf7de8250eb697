SELECT 1 AS run, rows_processed AS rows_loaded, rows_processed > 0 AS published FROM ${run_ledger}
UNION ALL
SELECT 2, 0, false
