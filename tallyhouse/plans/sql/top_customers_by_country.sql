-- The ten customers who spent most in each country.
WITH lines AS (
    SELECT o.*, p.category, o.quantity * CAST(p.price AS DECIMAL(24, 2)) AS revenue
    FROM store_orders o
    JOIN store_products p USING (product_id)
),
totals AS (
    SELECT customer_id, CAST(sum(revenue) AS DOUBLE) AS total_spend FROM lines GROUP BY customer_id
)
SELECT country, CAST(row_number() OVER best AS INTEGER) AS "position", customer_id, name, city,
       total_spend
FROM totals
JOIN store_customers USING (customer_id)
WINDOW best AS (PARTITION BY country ORDER BY total_spend DESC NULLS LAST, customer_id)
QUALIFY "position" <= 10
