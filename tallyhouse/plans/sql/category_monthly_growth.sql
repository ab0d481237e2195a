-- Each category's months against the month and the year before.
WITH lines AS (
    SELECT o.*, p.category, o.quantity * CAST(p.price AS DECIMAL(24, 2)) AS revenue
    FROM store_orders o
    JOIN store_products p USING (product_id)
),
months AS (
    SELECT category, date_trunc('month', order_date) AS month, sum(revenue) AS total,
           lag(sum(revenue)) OVER (PARTITION BY category ORDER BY month) AS previous
    FROM lines
    WHERE order_date IS NOT NULL
    GROUP BY category, month
)
SELECT m.category, strftime(m.month, '%Y-%m') AS year_month,
       CAST(m.total AS DOUBLE) AS monthly_revenue,
       CAST(m.previous AS DOUBLE) AS previous_month_revenue,
       CAST(y.total AS DOUBLE) AS last_year_revenue,
       coalesce(100 * (m.total - m.previous) / nullif(previous_month_revenue, 0), 0) AS mom_growth_pct,
       coalesce(100 * (m.total - y.total) / nullif(last_year_revenue, 0), 0) AS yoy_growth_pct
FROM months m
LEFT JOIN months y
    ON y.category IS NOT DISTINCT FROM m.category AND y.month + INTERVAL 12 MONTH = m.month
