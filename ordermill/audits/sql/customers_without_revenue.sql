SELECT customer_id, customer_name, registration_date, count(order_id) AS orders_placed,
       CASE WHEN count(order_id) = 0 THEN 'no_orders'
            WHEN bool_and(status = 'cancelled') THEN 'all_cancelled'
            ELSE 'no_valid_lines' END AS reason
FROM customers
LEFT JOIN shop_orders USING (customer_id)
WHERE customer_id NOT IN (SELECT customer_id FROM ${valid_lines})
GROUP BY customer_id, customer_name, registration_date
