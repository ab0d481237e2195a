-- The daily report, rebuilt from the latest version of each order.
WITH fitting AS (
    SELECT order_id, customer_id, product_id, CAST(quantity AS INTEGER) AS quantity,
           make_timestamp(order_epoch * 1000000) AS order_date, chunk_no
    FROM order_chunks
    WHERE (quantity IS NULL OR quantity BETWEEN -2147483648 AND 2147483647)
      AND (order_epoch IS NULL OR order_epoch BETWEEN -62135596800 AND 253402300799)
),
latest AS (
    SELECT *
    FROM (SELECT * FROM fitting UNION ALL BY NAME SELECT * FROM store_orders)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY chunk_no DESC NULLS LAST) = 1
)
SELECT CAST(order_date AS DATE) AS order_day, category,
       CAST(sum(quantity * CAST(price AS DECIMAL(24, 2))) AS DOUBLE) AS daily_revenue,
       CAST(sum(quantity) AS BIGINT) AS units_sold
FROM latest
JOIN store_products USING (product_id)
GROUP BY order_day, category
