-- Each month's change in gross revenue, split into volume, category mix and unit price.
WITH sales AS (
    SELECT strftime(order_date, '%Y-%m') AS year_month, category, sum(quantity) AS units,
           sum(quantity * CAST(round(price * 100) AS BIGINT)) AS cents,
           dense_rank() OVER (ORDER BY year_month) AS month_no
    FROM store_orders
    JOIN store_products USING (product_id)
    WHERE order_date IS NOT NULL AND quantity > 0 AND price IS NOT NULL
    GROUP BY year_month, category
),
months AS (
    SELECT s.year_month, s.month_no, sum(s.units) AS units, sum(s.cents) AS cents,
           sum(coalesce(s.units * b.cents // b.units, s.cents)) AS at_old_prices
    FROM sales s
    LEFT JOIN sales b ON b.month_no = s.month_no - 1 AND b.category IS NOT DISTINCT FROM s.category
    GROUP BY s.year_month, s.month_no
)
SELECT m.year_month, m.cents / 100 AS gross_revenue, CAST(m.units AS BIGINT) AS units_sold,
       (m.units * b.cents // b.units - b.cents) / 100 AS volume_effect,
       (m.at_old_prices - m.units * b.cents // b.units) / 100 AS mix_effect,
       if(b.units IS NULL, NULL, m.cents - m.at_old_prices) / 100 AS price_effect
FROM months m
LEFT JOIN months b ON b.month_no = m.month_no - 1
