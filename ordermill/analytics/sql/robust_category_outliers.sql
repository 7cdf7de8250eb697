WITH spending AS (
    SELECT category, customer_id, sum(line_total) AS amount FROM ${valid_lines} GROUP BY ALL
),
quartiles AS (
    SELECT category, list(amount ORDER BY amount)[(count(*) + 3) // 4] AS low,
           list(amount ORDER BY amount)[(3 * count(*) + 3) // 4] AS high
    FROM spending
    GROUP BY category
)
SELECT category, customer_id, CAST(amount AS DOUBLE) AS category_revenue, CAST(low AS DOUBLE) AS q1,
       CAST(high AS DOUBLE) AS q3, CAST(high + 3 * (high - low) AS DOUBLE) AS fence
FROM spending
JOIN quartiles USING (category)
WHERE amount > high + 3 * (high - low)
