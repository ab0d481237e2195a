-- The age curve, the price range and Hill's estimates of the tails of demand.
WITH ages AS (
    SELECT least(greatest(age, 18), 90) AS age FROM store_customers WHERE age IS NOT NULL
),
counts AS (
    SELECT 'customer' AS entity, count(customer_id) AS orders FROM store_orders GROUP BY customer_id
    UNION ALL
    SELECT 'product', count(product_id) FROM store_orders GROUP BY product_id
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY entity ORDER BY orders DESC) AS place,
           count(*) OVER (PARTITION BY entity) // 10 AS k
    FROM counts
    WHERE orders > 0
),
shapes AS (
    SELECT entity, count(*) / nullif(sum(ln(tail.orders / edge.orders)), 0) AS shape
    FROM ranked tail
    JOIN ranked edge USING (entity)
    WHERE tail.place <= tail.k AND edge.place = edge.k + 1
    GROUP BY entity
)
SELECT 'age_mean' AS parameter, avg(age) AS estimate FROM ages
UNION ALL SELECT 'age_deviation', stddev_pop(age) FROM ages
UNION ALL SELECT 'price_min', min(price) FROM store_products WHERE price > 0
UNION ALL SELECT 'price_max', max(price) FROM store_products WHERE price > 0
UNION ALL SELECT 'customer_shape', max(shape) FROM shapes WHERE entity = 'customer'
UNION ALL SELECT 'product_shape', max(shape) FROM shapes WHERE entity = 'product'
