-- Every order of a known product, priced.
SELECT order_id, customer_id, product_id, quantity, category, price,
       CAST(order_date AS DATE) AS order_day, strftime(order_date, '%Y-%m') AS year_month,
       quantity * price AS line_revenue
FROM store_orders
JOIN store_products USING (product_id)
