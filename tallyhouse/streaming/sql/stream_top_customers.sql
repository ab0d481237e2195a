-- The board of customers once all orders have arrived.
WITH lines AS (
    SELECT o.*, p.category, o.quantity * CAST(p.price AS DECIMAL(24, 2)) AS revenue
    FROM store_orders o
    JOIN store_products p USING (product_id)
)
SELECT CAST(row_number() OVER best AS INTEGER) AS "position", customer_id,
       CAST(sum(revenue) AS DOUBLE) AS total_spend
FROM lines
GROUP BY customer_id
WINDOW best AS (ORDER BY sum(revenue) DESC NULLS LAST, customer_id NULLS FIRST)
QUALIFY "position" <= 10
