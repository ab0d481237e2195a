-- The ten customers who spent most.
WITH lines AS (
    SELECT o.*, p.category, o.quantity * CAST(p.price AS DECIMAL(24, 2)) AS revenue
    FROM store_orders o
    JOIN store_products p USING (product_id)
)
SELECT customer_id, CAST(sum(revenue) AS DOUBLE) AS total_spend
FROM lines
GROUP BY customer_id
ORDER BY total_spend DESC NULLS LAST, customer_id NULLS FIRST
LIMIT 10
