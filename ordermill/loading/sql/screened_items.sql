WITH faults AS (
    SELECT *, count(*) AS copies,
           CASE WHEN item_id IS NULL OR order_id IS NULL OR product_id IS NULL
                  OR quantity IS NULL THEN 'missing'
                WHEN units IS NULL THEN 'type'
                WHEN units <= 0 THEN 'check' END AS fault
    FROM ${read_items}
    GROUP BY ALL
),
loaded_orders AS (SELECT order_id FROM ${screened_orders} WHERE outcome = 'loaded'),
loaded_products AS (SELECT product_id FROM ${screened_products} WHERE outcome = 'loaded')
SELECT *,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN count(*) OVER (PARTITION BY fault, item_id) > 1 THEN 'duplicate'
            WHEN order_id NOT IN (FROM loaded_orders)
              OR product_id NOT IN (FROM loaded_products) THEN 'orphan'
            ELSE 'loaded' END AS outcome
FROM faults
