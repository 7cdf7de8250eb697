WITH runs AS (
    SELECT * FROM etl_metadata
    UNION
    SELECT TIMESTAMP '2025-01-01 06:00:00', TIMESTAMP '2025-01-01 06:05:00',
           if(min(total_revenue) <= 0, 0, count(*)),
           if(min(total_revenue) <= 0, 'failed', 'success')
    FROM ${customer_analytics_incremental}
),
marked AS (
    SELECT *, (
        SELECT coalesce(max(start_time), TIMESTAMP '2000-01-01')
        FROM runs AS earlier
        WHERE earlier.status = 'success' AND earlier.start_time < runs.start_time
    ) AS watermark
    FROM runs
)
SELECT *, (
    SELECT count(*)
    FROM runs
    WHERE runs.status <> 'success'
      AND runs.start_time > marked.watermark AND runs.start_time < marked.start_time
) AS failures_before
FROM marked
