WITH faults AS (
    SELECT *, count(*) AS copies,
           CASE WHEN customer_id IS NULL OR customer_name IS NULL OR email IS NULL
                  OR registration_date IS NULL THEN 'missing'
                WHEN length(customer_name) > 100 OR length(email) > 150 OR length(city) > 50
                  OR registered IS NULL THEN 'type' END AS fault
    FROM ${read_customers}
    GROUP BY ALL
)
SELECT *,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN count(*) OVER (PARTITION BY fault, customer_id) > 1
              OR count(*) OVER (PARTITION BY fault, email) > 1 THEN 'duplicate'
            ELSE 'loaded' END AS outcome
FROM faults
