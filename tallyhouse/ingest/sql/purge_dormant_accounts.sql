-- The accounts that stay, and all orders without the ids of other accounts.
WITH staying AS (
    SELECT customer_id
    FROM store_customers LEFT JOIN store_orders USING (customer_id)
    GROUP BY customer_id
    HAVING coalesce(max(greatest(registration_date, order_date)) >= TIMESTAMP '2023-01-01', true)
)
SELECT 'customers' AS dataset, customer_id, NULL AS order_id, NULL AS product_id, NULL AS quantity, NULL AS order_date
FROM staying
UNION ALL
SELECT 'orders', s.customer_id, order_id, product_id, quantity, order_date
FROM store_orders o LEFT JOIN staying s ON o.customer_id = s.customer_id
