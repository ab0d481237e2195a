-- Each category's days with trailing totals.
WITH lines AS (
    SELECT o.*, p.category, o.quantity * CAST(p.price AS DECIMAL(24, 2)) AS revenue
    FROM store_orders o
    JOIN store_products p USING (product_id)
),
days AS (
    SELECT category, CAST(order_date AS DATE) AS order_day, sum(revenue) AS total
    FROM lines
    WHERE order_date IS NOT NULL
    GROUP BY category, order_day
)
SELECT category, order_day, CAST(total AS DOUBLE) AS daily_revenue,
       CAST(sum(total) OVER (timeline RANGE INTERVAL 6 DAY PRECEDING) AS DOUBLE) AS revenue_7d,
       CAST(sum(total) OVER (timeline RANGE INTERVAL 27 DAY PRECEDING) AS DOUBLE) AS revenue_28d,
       CAST(sum(total) OVER this_year AS DOUBLE) AS revenue_ytd
FROM days
WINDOW timeline AS (PARTITION BY category ORDER BY order_day),
       this_year AS (PARTITION BY category, year(order_day) ORDER BY order_day)
