WITH faults AS (
    SELECT *, count(*) AS copies,
           CASE WHEN order_id IS NULL OR customer_id IS NULL OR order_date IS NULL
                  OR status IS NULL THEN 'missing'
                WHEN length(status) > 20 OR dated IS NULL THEN 'type'
                WHEN status NOT IN ('completed', 'shipped', 'processing', 'cancelled')
                    THEN 'check' END AS fault
    FROM ${read_orders}
    GROUP BY ALL
),
parents AS (SELECT customer_id FROM ${screened_customers} WHERE outcome = 'loaded')
SELECT *,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN count(*) OVER (PARTITION BY fault, order_id) > 1 THEN 'duplicate'
            WHEN customer_id NOT IN (FROM parents) THEN 'orphan'
            ELSE 'loaded' END AS outcome
FROM faults
