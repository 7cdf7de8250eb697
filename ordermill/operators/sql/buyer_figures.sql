-- Every buyer's id, known or not, with all the figures that the summaries choose from.
WITH lines AS ${valid_lines},
totals AS (
    SELECT customer_id, count(DISTINCT order_id) AS total_orders, sum(line_total) AS revenue,
           CAST(sum(line_total) AS DOUBLE) AS total_revenue, max(order_date) AS last_order_date
    FROM lines
    GROUP BY customer_id
),
favourites AS (
    SELECT customer_id, category AS top_category
    FROM lines
    GROUP BY customer_id, category
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY sum(line_total) DESC, category) = 1
)
SELECT *, total_revenue / total_orders AS avg_order_value,
       coalesce(
           total_revenue > avg(revenue) OVER () + 3 * stddev_samp(total_revenue) OVER (), false
       ) AS is_outlier
FROM totals
JOIN favourites USING (customer_id)
