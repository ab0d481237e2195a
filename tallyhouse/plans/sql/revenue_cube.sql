-- Revenue, units and buyers by year, category and country, with all subtotals.
WITH lines AS (
    SELECT o.*, p.category, o.quantity * CAST(p.price AS DECIMAL(24, 2)) AS revenue
    FROM store_orders o
    JOIN store_products p USING (product_id)
)
SELECT CAST(grouping(order_year, category, country) AS INTEGER) AS rolled_up,
       order_year, category, country, CAST(sum(revenue) AS DOUBLE) AS revenue,
       CAST(sum(quantity) AS BIGINT) AS units_sold, count(DISTINCT customer_id) AS buyers
FROM (SELECT *, CAST(year(order_date) AS INTEGER) AS order_year FROM lines)
LEFT JOIN store_customers USING (customer_id)
GROUP BY CUBE (order_year, category, country)
HAVING count(*) > 0
