-- Pairs of products that share a fifth of their buyers, by brute force.
WITH buyers AS (
    SELECT product_id, customer_id, count(*) OVER (PARTITION BY product_id) AS size
    FROM store_orders
    SEMI JOIN store_products USING (product_id)
    WHERE customer_id IS NOT NULL
    GROUP BY product_id, customer_id
)
SELECT a.product_id AS product_a, b.product_id AS product_b,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM buyers a
JOIN buyers b ON a.customer_id = b.customer_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.size, b.size
HAVING 6 * count(*) >= a.size + b.size
