-- How concentrated revenue is among customers and among products.
WITH lines AS (
    SELECT o.*, p.category, o.quantity * CAST(p.price AS DECIMAL(24, 2)) AS revenue
    FROM store_orders o
    JOIN store_products p USING (product_id)
),
totals AS (
    SELECT 'customer' AS entity, sum(revenue) AS total
    FROM lines
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
    UNION ALL
    SELECT 'product', sum(revenue) FROM lines GROUP BY product_id
),
ranked AS (
    SELECT entity, total, count(*) OVER largest AS place, sum(total) OVER largest AS so_far,
           count(*) OVER (PARTITION BY entity) AS n, sum(total) OVER (PARTITION BY entity) AS whole
    FROM totals
    WHERE total > 0
    WINDOW largest AS (PARTITION BY entity ORDER BY total DESC ROWS UNBOUNDED PRECEDING)
)
SELECT entity, count(total) AS entities,
       sum(total) FILTER (place <= (n + 4) // 5) / CAST(max(whole) AS DOUBLE) AS top_fifth_share,
       min(place) FILTER (5 * so_far >= 4 * whole) AS entities_for_80_pct,
       sum(total * (n + 1 - 2 * place)) / CAST(max(whole) AS DOUBLE) / max(n) AS gini
FROM (VALUES ('customer'), ('product')) kinds(entity)
LEFT JOIN ranked USING (entity)
GROUP BY entity
