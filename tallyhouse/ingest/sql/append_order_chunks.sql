-- All order rows and all chunk rows that fit.
WITH fitting AS (
    SELECT order_id, customer_id, product_id, CAST(quantity AS INTEGER) AS quantity,
           make_timestamp(order_epoch * 1000000) AS order_date, chunk_no
    FROM order_chunks
    WHERE (quantity IS NULL OR quantity BETWEEN -2147483648 AND 2147483647)
      AND (order_epoch IS NULL OR order_epoch BETWEEN -62135596800 AND 253402300799)
)
SELECT order_id, customer_id, product_id, quantity, order_date FROM store_orders
UNION ALL
SELECT order_id, customer_id, product_id, quantity, order_date FROM fitting
