WITH RECURSIVE passes AS (
    SELECT customer_id, total_revenue, 0 AS number, CAST('infinity' AS DOUBLE) AS threshold
    FROM ${buyer_figures}
    UNION ALL
    SELECT customer_id, total_revenue, number + 1,
           avg(CAST(total_revenue AS DECIMAL(38, 2))) OVER ()
               + 3 * stddev_samp(total_revenue) OVER ()
    FROM passes
    WHERE total_revenue <= threshold AND number < 10
)
SELECT customer_id, total_revenue, number AS removed_in_round, threshold
FROM passes
WHERE total_revenue > threshold
