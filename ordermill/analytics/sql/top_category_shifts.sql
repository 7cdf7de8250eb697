WITH earlier AS (
    WITH shop_orders AS (FROM main.shop_orders WHERE year(order_date) = 2023) FROM ${buyer_figures}
),
later AS (
    WITH shop_orders AS (FROM main.shop_orders WHERE year(order_date) = 2024) FROM ${buyer_figures}
)
SELECT earlier.top_category AS from_category, later.top_category AS to_category,
       count(*) AS customer_count,
       CAST(coalesce(sum(earlier.revenue), 0) AS DOUBLE) AS revenue_before,
       CAST(coalesce(sum(later.revenue), 0) AS DOUBLE) AS revenue_after
FROM earlier
FULL JOIN later USING (customer_id)
GROUP BY ALL
