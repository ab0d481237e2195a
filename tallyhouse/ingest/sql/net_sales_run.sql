-- Sales and refunds per month and category, over the latest version of each order.
WITH versions AS (
    SELECT order_id, product_id, quantity, make_timestamp(order_epoch * 1000000) AS order_date, chunk_no
    FROM order_chunks
    WHERE coalesce(quantity BETWEEN -2147483648 AND 2147483647, true)
      AND coalesce(order_epoch BETWEEN -62135596800 AND 253402300799, true)
    UNION ALL
    SELECT order_id, product_id, quantity, order_date, NULL FROM store_orders
), latest AS (
    SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY chunk_no DESC NULLS LAST) = 1
), sales AS (
    SELECT order_id, quantity, order_date, category, CAST(price AS DECIMAL(18, 2)) AS price
    FROM latest JOIN store_products USING (product_id)
    WHERE order_date IS NOT NULL AND quantity > 0 AND price IS NOT NULL
), claims AS (
    SELECT return_date, category, price,
           least(r.quantity, s.quantity + r.quantity
                             - sum(r.quantity) OVER (PARTITION BY order_id ORDER BY return_date, return_id)) AS units
    FROM (SELECT DISTINCT * FROM order_returns) r JOIN sales s USING (order_id)
    WHERE r.quantity > 0 AND return_date >= order_date
), booked AS (
    SELECT order_date AS booked_at, category, price, quantity AS sold, 0 AS refunded FROM sales
    UNION ALL
    SELECT return_date, category, price, 0, CAST(units AS BIGINT) FROM claims WHERE units > 0
)
SELECT strftime(booked_at, '%Y-%m') AS year_month, category,
       CAST(sum(sold) AS BIGINT) AS units_sold,
       CAST(sum(sold * price) AS DOUBLE) AS gross_revenue,
       CAST(sum(refunded) AS BIGINT) AS units_refunded,
       CAST(sum(refunded * price) AS DOUBLE) AS refunds,
       CAST(sum((sold - refunded) * price) AS DOUBLE) AS net_revenue
FROM booked
GROUP BY ALL
