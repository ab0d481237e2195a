-- The three sales reports, stacked.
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
),
stacked AS (
    SELECT 'top_customers' AS report, customer_id, sum(revenue) AS total,
           row_number() OVER (ORDER BY total DESC NULLS LAST, customer_id NULLS FIRST) AS place
    FROM lines
    GROUP BY customer_id
    QUALIFY place <= 10
    UNION ALL BY NAME
    SELECT 'daily_category' AS report, CAST(order_date AS DATE) AS order_day, category,
           sum(revenue) AS total, CAST(sum(quantity) AS BIGINT) AS units_sold,
           row_number() OVER (
               ORDER BY order_day DESC NULLS LAST, total DESC NULLS LAST, category NULLS FIRST
           ) AS place
    FROM lines
    GROUP BY order_day, category
    QUALIFY place <= 20
    UNION ALL BY NAME
    SELECT 'monthly_trend' AS report, *, row_number() OVER (ORDER BY year_month NULLS FIRST) AS place,
           coalesce(
               sign(total - previous) * sign(previous)
               * (CAST(2000000 * abs(total - previous) + 100 * abs(previous) AS HUGEINT)
                  // CAST(200 * abs(nullif(previous, 0)) AS HUGEINT)) / 100,
               0
           ) AS mom_growth_pct
    FROM months
)
SELECT report, CAST(place AS INTEGER) AS "position", customer_id, order_day, category, year_month,
       CAST(total AS DOUBLE) AS revenue, units_sold,
       CAST(previous AS DOUBLE) AS previous_month_revenue, mom_growth_pct
FROM stacked
