SELECT date_trunc('hour', changed_at) AS window_start, count(*) AS change_count,
       count(*) FILTER (change_type = 'insert') AS inserts,
       count(*) FILTER (change_type = 'delete') AS deletes,
       count(*) FILTER (change_type = 'update' AND status = 'shipped') AS shipped,
       count(*) FILTER (change_type = 'update' AND status = 'completed') AS completed,
       count(*) FILTER (change_type = 'update' AND status = 'cancelled') AS cancelled
FROM (SELECT DISTINCT * FROM order_changes)
GROUP BY window_start
