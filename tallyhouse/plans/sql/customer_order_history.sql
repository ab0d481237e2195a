-- Each distinct order's place in its customer's history.
SELECT order_id, customer_id, row_number() OVER history AS order_no,
       (epoch_us(order_date) - epoch_us(lag(order_date) OVER history)) // 1000000
           AS seconds_since_previous,
       CAST(sum(coalesce(quantity * CAST(price AS DECIMAL(24, 2)), 0)) OVER history AS DOUBLE)
           AS running_spend
FROM (SELECT DISTINCT * FROM store_orders)
LEFT JOIN store_products USING (product_id)
WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
WINDOW history AS (PARTITION BY customer_id ORDER BY order_date, order_id)
