WITH runs AS (
    SELECT start_time AS run_start,
           lag(start_time, 1, TIMESTAMP '2000-01-01') OVER (ORDER BY start_time) AS watermark
    FROM (
        SELECT start_time FROM etl_metadata WHERE status = 'success'
        UNION SELECT TIMESTAMP '2025-01-01 06:00:00'
    )
),
totals AS (
    SELECT run_start, customer_id, sum(line_total) AS revenue
    FROM ${valid_lines}
    LEFT JOIN ${entry_times} USING (order_id)
    JOIN runs ON coalesce(entered_at, order_date) <= run_start AND order_date > watermark
    GROUP BY ALL
),
flagged AS (
    SELECT *, revenue > avg(revenue) OVER run + 3 * stddev_samp(revenue) OVER run AS is_outlier
    FROM totals
    WINDOW run AS (PARTITION BY run_start)
)
SELECT run_start, count(revenue) AS total_records,
       CAST(coalesce(sum(revenue), 0) AS DOUBLE) AS total_revenue,
       count(*) FILTER (is_outlier) AS outlier_count, coalesce(min(revenue) > 0, true) AS passed
FROM runs
LEFT JOIN (FROM flagged SEMI JOIN customers USING (customer_id)) USING (run_start)
GROUP BY run_start
