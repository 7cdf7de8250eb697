WITH faults AS (
    SELECT *, count(*) AS copies,
           CASE WHEN product_id IS NULL OR product_name IS NULL OR category IS NULL
                  OR unit_price IS NULL THEN 'missing'
                WHEN length(product_name) > 150 OR length(category) > 50 OR price IS NULL
                    THEN 'type'
                WHEN price <= 0 THEN 'check' END AS fault
    FROM ${read_products}
    GROUP BY ALL
)
SELECT *,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN count(*) OVER (PARTITION BY fault, product_id) > 1 THEN 'duplicate'
            ELSE 'loaded' END AS outcome
FROM faults
