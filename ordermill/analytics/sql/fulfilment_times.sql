WITH waits AS (
    SELECT CAST(date_trunc('week', entered_at) AS DATE) AS entry_week, (
        SELECT (epoch_us(min(changed_at)) - epoch_us(entered_at)) / 1e6 / 3600
        FROM order_changes
        WHERE order_id = entries.order_id AND status = 'shipped' AND changed_at >= entered_at
    ) AS hours
    FROM ${entry_times} AS entries
)
SELECT entry_week, count(*) AS orders_entered, count(hours) AS orders_shipped,
       avg(hours) AS mean_hours,
       list(hours ORDER BY hours NULLS LAST)[(count(hours) + 1) // 2] AS median_hours,
       list(hours ORDER BY hours NULLS LAST)[(9 * count(hours) + 9) // 10] AS p90_hours
FROM waits
GROUP BY entry_week
