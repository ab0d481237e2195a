-- Distinct orders placed in their customer's first week.
SELECT DISTINCT order_id, customer_id, registration_date, order_date
FROM store_orders
JOIN store_customers USING (customer_id)
WHERE order_date >= registration_date AND order_date < registration_date + INTERVAL 7 DAY
