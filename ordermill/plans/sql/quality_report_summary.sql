WITH summary AS ${flagged_totals},
report AS (
    SELECT '2025-01-01T06:00:00.250000' AS etl_timestamp, count(*) AS total_records_checked,
           count(*) = count(customer_name) AS no_nulls,
           coalesce(min(total_revenue) > 0, true) AS revenue_positive,
           count(*) = count(DISTINCT customer_id) AS unique_ids,
           count(*) FILTER (is_outlier) AS outlier_count
    FROM summary
)
SELECT report.*, customer_id, total_revenue
FROM report
LEFT JOIN summary ON is_outlier
