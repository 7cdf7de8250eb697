WITH states AS (
    SELECT DISTINCT order_id, change_id, changed_at,
           if(change_type = 'delete', 'deleted', status) AS state
    FROM order_changes
),
openings AS (
    FROM states
    WINDOW history AS (PARTITION BY order_id ORDER BY change_id)
    QUALIFY row_number() OVER history = 1 OR state IS DISTINCT FROM lag(state) OVER history
)
SELECT order_id, CAST(row_number() OVER periods AS INTEGER) AS version, state AS status,
       changed_at AS valid_from, lead(changed_at) OVER periods AS valid_to,
       valid_to IS NULL AS is_current
FROM openings
WINDOW periods AS (PARTITION BY order_id ORDER BY change_id)
