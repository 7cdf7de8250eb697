WITH gaps AS (
    SELECT customer_id, changed_at,
           changed_at - lag(changed_at) OVER (PARTITION BY customer_id ORDER BY changed_at) AS gap
    FROM (SELECT DISTINCT * FROM order_changes)
    WHERE change_type = 'insert' AND customer_id IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTE)
                  OVER (PARTITION BY customer_id ORDER BY changed_at) AS session
    FROM gaps
)
SELECT customer_id, min(changed_at) AS session_start, max(changed_at) AS session_end,
       count(*) AS order_count
FROM numbered
GROUP BY customer_id, session
