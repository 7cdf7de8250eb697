SELECT '2025-01-01T06:00:00.000000' AS timestamp, count(*) AS total_records,
       count(*) = count(product_name) AS no_nulls,
       coalesce(min(total_revenue) > 0, true) AS revenue_positive,
       count(*) = count(DISTINCT product_id) AS unique_ids
FROM ${product_figures}
