-- What each new order of the chunks gets from the stock, first come first served.
WITH offered AS (
    SELECT * FROM order_chunks
    WHERE coalesce(quantity BETWEEN -2147483648 AND 2147483647, true)
      AND coalesce(order_epoch BETWEEN -62135596800 AND 253402300799, true)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY chunk_no DESC) = 1
), queued AS (
    SELECT order_id, product_id, quantity,
           greatest(greatest(stock, 0) + quantity
                    - sum(quantity) OVER (PARTITION BY product_id ORDER BY order_epoch NULLS LAST, order_id), 0) AS on_hand
    FROM offered ANTI JOIN store_orders USING (order_id) JOIN store_products USING (product_id)
    WHERE quantity > 0
)
SELECT order_id, product_id, CAST(quantity AS INT) AS quantity,
       CAST(least(quantity, on_hand) AS INT) AS allocated,
       CAST(quantity - least(quantity, on_hand) AS INT) AS backordered,
       CAST(greatest(on_hand - quantity, 0) AS BIGINT) AS stock_left
FROM queued
