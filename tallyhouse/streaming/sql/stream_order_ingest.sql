-- Each order once.
SELECT DISTINCT order_id, customer_id, product_id, quantity, order_date
FROM store_orders
