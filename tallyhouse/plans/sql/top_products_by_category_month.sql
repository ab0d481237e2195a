-- The five products with the most revenue per month and category.
WITH lines AS (
    SELECT o.*, p.category, o.quantity * CAST(p.price AS DECIMAL(24, 2)) AS revenue
    FROM store_orders o
    JOIN store_products p USING (product_id)
),
totals AS (
    SELECT strftime(order_date, '%Y-%m') AS year_month, product_id,
           CAST(sum(revenue) AS DOUBLE) AS product_revenue, CAST(sum(quantity) AS BIGINT) AS units_sold
    FROM lines
    WHERE order_date IS NOT NULL AND revenue IS NOT NULL
    GROUP BY year_month, product_id
)
SELECT year_month, category, CAST(row_number() OVER best AS INTEGER) AS "position", product_id,
       product_name, product_revenue, units_sold
FROM totals
JOIN store_products USING (product_id)
WINDOW best AS (PARTITION BY year_month, category ORDER BY product_revenue DESC, product_id)
QUALIFY "position" <= 5
