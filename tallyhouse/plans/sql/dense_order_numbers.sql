-- Distinct orders numbered 1 to n in time order.
SELECT order_id, order_date, row_number() OVER (ORDER BY order_date NULLS LAST, order_id) AS order_no
FROM (SELECT DISTINCT order_id, order_date FROM store_orders)
