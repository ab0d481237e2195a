-- Active customers and revenue of each registration month in each later month.
WITH lines AS (
    SELECT o.*, p.category, o.quantity * CAST(p.price AS DECIMAL(24, 2)) AS revenue
    FROM store_orders o
    JOIN store_products p USING (product_id)
),
accounts AS (
    SELECT customer_id, registration_date, strftime(registration_date, '%Y-%m') AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM store_customers
)
SELECT cohort_month,
       CAST(date_diff('month', registration_date, order_date) AS INTEGER) AS months_since,
       cohort_size, count(DISTINCT customer_id) AS active_customers,
       active_customers / cohort_size AS retention, CAST(sum(revenue) AS DOUBLE) AS revenue
FROM lines
JOIN accounts USING (customer_id)
WHERE order_date >= registration_date
GROUP BY cohort_month, months_since, cohort_size
