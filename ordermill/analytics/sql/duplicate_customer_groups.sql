WITH RECURSIVE details AS (
    SELECT customer_id,
           nullif(regexp_replace(lower(trim(email, ' ')), '^([^+@]*)\+[^@]*@', '\1@'), '')
               AS mailbox,
           nullif(lower(trim(customer_name, ' ')), '') AS name,
           nullif(lower(trim(city, ' ')), '') AS city
    FROM customers
),
links (one, other) AS (
    SELECT a.customer_id, b.customer_id FROM details a JOIN details b USING (mailbox)
    UNION
    SELECT a.customer_id, b.customer_id FROM details a JOIN details b USING (name, city)
),
reach (customer_id, reached) AS (
    SELECT customer_id, customer_id FROM customers
    UNION
    SELECT customer_id, other FROM reach JOIN links ON reached = one
),
grouped AS (SELECT customer_id, min(reached) AS group_id FROM reach GROUP BY customer_id)
SELECT customer_id, group_id, count(*) OVER person AS group_size,
       CAST(coalesce(sum(revenue) OVER person, 0) AS DOUBLE) AS group_revenue
FROM grouped
LEFT JOIN ${buyer_figures} USING (customer_id)
WINDOW person AS (PARTITION BY group_id)
