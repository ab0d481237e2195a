-- Days more than three deviations off the 28 days before them.
WITH lines AS (
    SELECT o.*, p.category, o.quantity * CAST(p.price AS DECIMAL(24, 2)) AS revenue
    FROM store_orders o
    JOIN store_products p USING (product_id)
),
days AS (
    SELECT category, CAST(order_date AS DATE) AS order_day, CAST(sum(revenue) AS DOUBLE) AS total
    FROM lines
    WHERE order_date IS NOT NULL AND revenue IS NOT NULL
    GROUP BY category, order_day
),
steps AS (SELECT CAST(range AS INTEGER) AS step FROM range(1, 29)),
candidates AS (
    SELECT DISTINCT category, order_day + step AS order_day
    FROM days, steps
    WHERE order_day + step <= (SELECT max(order_day) FROM days)
),
baselines AS (
    SELECT c.category, c.order_day, avg(coalesce(d.total, 0)) AS baseline,
           stddev_samp(coalesce(d.total, 0)) AS deviation
    FROM (SELECT *, order_day - step AS earlier_day FROM candidates, steps) c
    LEFT JOIN days d ON d.category IS NOT DISTINCT FROM c.category AND d.order_day = c.earlier_day
    GROUP BY c.category, c.order_day
    HAVING min(coalesce(d.total, 0)) < max(coalesce(d.total, 0))
)
SELECT b.category, b.order_day, coalesce(d.total, 0) AS daily_revenue, baseline,
       (daily_revenue - baseline) / deviation AS z_score
FROM baselines b
LEFT JOIN days d ON d.category IS NOT DISTINCT FROM b.category AND d.order_day = b.order_day
WHERE abs(z_score) > 3
