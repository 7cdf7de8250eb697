WITH shop_orders AS (SELECT * FROM main.shop_orders WHERE order_date <= DATE '2024-12-31'),
buyers AS (SELECT *, count(*) OVER () AS n FROM ${buyer_figures})
SELECT customer_id, CAST(DATE '2024-12-31' - last_order_date AS INTEGER) AS recency_days,
       total_orders, total_revenue,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_order_date) - 1) // n AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY total_orders) - 1) // n AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // n AS INTEGER) AS monetary_score
FROM buyers
