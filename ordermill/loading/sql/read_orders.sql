-- Raw orders, with the date that their text spells, if any.
SELECT *,
       CASE WHEN regexp_full_match(order_date, ' *\d{4}-\d{2}-\d{2} *')
             AND trim(order_date) >= '0001'
            THEN try_cast(trim(order_date) AS DATE) END AS dated
FROM raw_orders
