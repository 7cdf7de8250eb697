WITH sales AS (
    SELECT nullif(lower(trim(city, ' ')), '') AS city_key, *
    FROM customers
    LEFT JOIN ${valid_lines} USING (customer_id)
),
favourites AS (
    SELECT city_key, category AS top_category
    FROM sales
    WHERE category IS NOT NULL
    GROUP BY city_key, category
    QUALIFY row_number() OVER (PARTITION BY city_key ORDER BY sum(line_total) DESC, category) = 1
),
cities AS (
    SELECT city_key, count(DISTINCT customer_id) AS customer_count,
           count(DISTINCT customer_id) FILTER (order_id IS NOT NULL) AS buyer_count,
           count(DISTINCT order_id) AS total_orders,
           CAST(coalesce(sum(line_total), 0) AS DOUBLE) AS total_revenue
    FROM sales
    GROUP BY city_key
)
SELECT cities.*, total_revenue / nullif(total_orders, 0) AS avg_order_value, top_category
FROM cities
LEFT JOIN favourites ON cities.city_key IS NOT DISTINCT FROM favourites.city_key
