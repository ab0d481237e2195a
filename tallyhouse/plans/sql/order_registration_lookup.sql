-- Every order row with its customer's registration and the seconds since.
SELECT order_id, customer_id, order_date, registration_date,
       micros // 1000000 - if(micros % 1000000 < 0, 1, 0) AS seconds_since_registration
FROM (
    SELECT *, epoch_us(order_date) - epoch_us(registration_date) AS micros
    FROM store_orders
    LEFT JOIN store_customers USING (customer_id)
)
