-- Revenue and units per day and category.
WITH lines AS (
    SELECT o.*, p.category, o.quantity * CAST(p.price AS DECIMAL(24, 2)) AS revenue
    FROM store_orders o
    JOIN store_products p USING (product_id)
)
SELECT CAST(order_date AS DATE) AS order_day, category,
       CAST(sum(revenue) AS DOUBLE) AS daily_revenue, CAST(sum(quantity) AS BIGINT) AS units_sold
FROM lines
GROUP BY order_day, category
ORDER BY order_day DESC NULLS LAST, daily_revenue DESC NULLS LAST, category NULLS FIRST
