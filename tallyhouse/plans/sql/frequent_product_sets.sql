-- Sets of products in a thousandth of all baskets, grown one product at a time.
WITH RECURSIVE items AS (
    SELECT DISTINCT product_id,
           dense_rank() OVER (ORDER BY customer_id, CAST(order_date AS DATE)) AS basket
    FROM store_orders
    SEMI JOIN store_products USING (product_id)
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
common AS (
    SELECT *, max(basket) OVER () AS n, count(*) OVER (PARTITION BY product_id) AS own
    FROM items
    QUALIFY own >= 2 AND own * 1000 >= n
),
occurrences(basket, product_ids, baskets, expected) AS (
    SELECT basket, [product_id], own, CAST(own AS DOUBLE) FROM common
    UNION ALL
    SELECT basket, list_append(product_ids, product_id),
           count(*) OVER (PARTITION BY product_ids, product_id) AS found, expected * own / n
    FROM occurrences
    JOIN common USING (basket)
    WHERE product_id > product_ids[-1]
    QUALIFY found >= 2 AND found * 1000 >= n
)
SELECT DISTINCT product_ids, baskets, baskets / expected AS lift
FROM occurrences
WHERE len(product_ids) > 1
