-- Each month's order rows by whether the reports can price them, and the revenue of repeated rows.
WITH numbered AS (
    SELECT strftime(order_date, '%Y-%m') AS year_month, p.product_id IS NOT NULL AS known,
           quantity * CAST(price AS DECIMAL(24, 2)) AS revenue,
           row_number() OVER (PARTITION BY order_id) > 1 AS repeated
    FROM store_orders o
    LEFT JOIN store_products p ON o.product_id = p.product_id
)
SELECT year_month,
       count(*) AS order_rows,
       count(*) FILTER (NOT known) AS unknown_product_rows,
       count(*) FILTER (known AND revenue IS NULL) AS unpriced_rows,
       count(revenue) AS priced_rows,
       count(*) FILTER (repeated) AS repeated_rows,
       CAST(sum(revenue) AS DOUBLE) AS reported_revenue,
       CAST(sum(revenue * CAST(repeated AS INTEGER)) AS DOUBLE) AS repeated_revenue
FROM numbered
GROUP BY year_month
