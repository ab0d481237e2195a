-- Every chunk row in the order schema, with the reason if it does not fit.
WITH tested AS (
    SELECT *, quantity BETWEEN -2147483648 AND 2147483647 AS quantity_fits,
           order_epoch BETWEEN -62135596800 AND 253402300799 AS epoch_fits
    FROM order_chunks
)
SELECT order_id, customer_id, product_id, TRY_CAST(quantity AS INTEGER) AS quantity,
       make_timestamp(if(epoch_fits, order_epoch, NULL) * 1000000) AS order_date, chunk_no,
       CASE WHEN NOT quantity_fits THEN 'quantity_overflow'
            WHEN NOT epoch_fits THEN 'epoch_out_of_range' END AS reject_reason
FROM tested
