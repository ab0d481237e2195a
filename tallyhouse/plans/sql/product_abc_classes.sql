-- Products classed by the share of revenue that better ones hold.
WITH lines AS (
    SELECT o.*, p.category, o.quantity * CAST(p.price AS DECIMAL(24, 2)) AS revenue
    FROM store_orders o
    JOIN store_products p USING (product_id)
),
totals AS (
    SELECT product_id, coalesce(sum(revenue), 0) AS total
    FROM store_products
    LEFT JOIN lines USING (product_id)
    GROUP BY product_id
),
ranked AS (
    SELECT product_id, sum(total) OVER (ORDER BY total DESC, product_id) AS so_far,
           sum(total) OVER () AS whole
    FROM totals
    WHERE total > 0
)
SELECT product_id, CAST(total AS DOUBLE) AS product_revenue,
       so_far / CAST(whole AS DOUBLE) AS cumulative_share,
       CASE WHEN 100 * (so_far - total) < 80 * whole THEN 'A'
            WHEN 100 * (so_far - total) < 95 * whole THEN 'B'
            ELSE 'C' END AS abc_class
FROM totals
LEFT JOIN ranked USING (product_id)
