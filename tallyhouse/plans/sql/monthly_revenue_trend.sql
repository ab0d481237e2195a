-- Revenue per month. Growth is rounded half up by integer division, to be exact.
WITH lines AS (
    SELECT o.*, p.category, o.quantity * CAST(p.price AS DECIMAL(24, 2)) AS revenue
    FROM store_orders o
    JOIN store_products p USING (product_id)
),
months AS (
    SELECT strftime(order_date, '%Y-%m') AS year_month, sum(revenue) AS total,
           lag(sum(revenue)) OVER (ORDER BY year_month NULLS FIRST) AS previous
    FROM lines
    GROUP BY year_month
)
SELECT year_month, CAST(total AS DOUBLE) AS monthly_revenue,
       CAST(previous AS DOUBLE) AS previous_month_revenue,
       coalesce(
           sign(total - previous) * sign(previous)
           * (CAST(2000000 * abs(total - previous) + 100 * abs(previous) AS HUGEINT)
              // CAST(200 * abs(nullif(previous, 0)) AS HUGEINT)) / 100,
           0
       ) AS mom_growth_pct
FROM months
ORDER BY year_month NULLS FIRST
