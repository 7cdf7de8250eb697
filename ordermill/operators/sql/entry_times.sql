-- When each order was entered, according to the change log.
SELECT order_id, min(changed_at) AS entered_at
FROM order_changes
WHERE change_type = 'insert'
GROUP BY order_id
