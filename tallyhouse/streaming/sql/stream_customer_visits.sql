-- Each customer's runs of orders with pauses of at most 30 minutes.
WITH lines AS (
    SELECT o.*, p.category, o.quantity * CAST(p.price AS DECIMAL(24, 2)) AS revenue
    FROM store_orders o
    JOIN store_products p USING (product_id)
),
marked AS (
    SELECT *, order_date > lag(order_date) OVER timeline + INTERVAL 30 MINUTE AS opens
    FROM lines
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
    WINDOW timeline AS (PARTITION BY customer_id ORDER BY order_date)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY order_date) AS visit
    FROM marked
)
SELECT customer_id, min(order_date) AS visit_start, max(order_date) AS visit_end,
       count(*) AS line_count, CAST(sum(revenue) AS DOUBLE) AS revenue
FROM numbered
GROUP BY customer_id, visit
