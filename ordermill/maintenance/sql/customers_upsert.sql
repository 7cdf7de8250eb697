WITH accepted AS (
    SELECT customer_id, customer_name, email, city, registered AS registration_date
    FROM ${screened_customers} AS raw
    WHERE outcome = 'loaded' AND NOT EXISTS (
        FROM customers WHERE email = raw.email AND customer_id <> raw.customer_id
    )
),
changed AS (FROM accepted EXCEPT FROM customers)
SELECT *, if(customer_id IN (SELECT customer_id FROM customers), 'updated', 'inserted') AS action
FROM changed
UNION ALL
SELECT *, 'unchanged' FROM customers ANTI JOIN changed USING (customer_id)
