-- What each chunk does to the orders as all earlier chunks leave them.
WITH delivered AS (
    SELECT *, count(*) AS copies,
           coalesce(quantity BETWEEN -2147483648 AND 2147483647, true)
               AND coalesce(order_epoch BETWEEN -62135596800 AND 253402300799, true) AS fits
    FROM order_chunks
    GROUP BY ALL
),
versions AS (
    SELECT order_id, chunk_no, [customer_id, product_id, quantity, order_epoch * 1000000] AS content
    FROM delivered
    WHERE fits
    UNION
    SELECT order_id, NULL, [customer_id, product_id, quantity, epoch_us(order_date)]
    FROM store_orders
),
compared AS (
    SELECT *, lag(content) OVER (PARTITION BY order_id ORDER BY chunk_no NULLS FIRST) AS earlier
    FROM versions
)
SELECT chunk_no,
       CAST(sum(copies) AS BIGINT) AS delivered_rows,
       CAST(sum(if(fits, 0, copies)) AS BIGINT) AS rejected_rows,
       CAST(sum(if(fits, copies - 1, 0)) AS BIGINT) AS repeated_rows,
       count(*) FILTER (fits AND earlier IS NULL) AS new_orders,
       count(*) FILTER (earlier IS NOT NULL AND earlier IS DISTINCT FROM content) AS corrected_orders,
       count(*) FILTER (earlier IS NOT NULL AND earlier IS NOT DISTINCT FROM content) AS resent_orders
FROM delivered
LEFT JOIN compared USING (order_id, chunk_no)
GROUP BY chunk_no
