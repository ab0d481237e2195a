-- For each product, the five others most often ordered next.
WITH steps AS (
    SELECT product_id,
           lead(product_id) OVER (PARTITION BY customer_id ORDER BY order_date, order_id)
               AS next_product_id
    FROM (SELECT DISTINCT * FROM store_orders)
    SEMI JOIN store_products USING (product_id)
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
)
SELECT product_id, CAST(row_number() OVER best AS INTEGER) AS "position", next_product_id,
       count(*) AS moves, count(*) / sum(count(*)) OVER (PARTITION BY product_id) AS move_share
FROM steps
WHERE product_id <> next_product_id
GROUP BY product_id, next_product_id
WINDOW best AS (PARTITION BY product_id ORDER BY count(*) DESC, next_product_id)
QUALIFY "position" <= 5
