WITH resolutions AS (
    SELECT order_id, min(changed_at) AS resolved_at
    FROM order_changes
    WHERE change_type = 'delete' OR status IN ('shipped', 'completed', 'cancelled')
    GROUP BY order_id
)
SELECT order_id, entered_at, entered_at + INTERVAL 72 HOUR AS deadline, resolved_at
FROM ${entry_times}
LEFT JOIN resolutions USING (order_id)
WHERE deadline < (SELECT max(changed_at) FROM order_changes)
  AND (resolved_at IS NULL OR resolved_at > deadline)
