WITH periods AS (
    SELECT *, coalesce(status NOT IN ('cancelled', 'deleted'), true) AS is_sale
    FROM ${order_status_history}
)
SELECT earlier.status AS from_status, later.status AS to_status, count(*) AS moves,
       avg(epoch_us(later.valid_from) - epoch_us(earlier.valid_from)) / 3600e6 AS mean_hours,
       CASE WHEN earlier.is_sale = later.is_sale THEN 'none'
            WHEN earlier.is_sale THEN 'lost'
            ELSE 'regained' END AS revenue_effect
FROM periods AS earlier
JOIN periods AS later ON later.order_id = earlier.order_id AND later.version = earlier.version + 1
GROUP BY ALL
