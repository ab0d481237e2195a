-- Revenue and buyers per decade of age and category.
WITH lines AS (
    SELECT o.*, p.category, o.quantity * CAST(p.price AS DECIMAL(24, 2)) AS revenue
    FROM store_orders o
    JOIN store_products p USING (product_id)
),
bands AS (
    SELECT CAST(CASE WHEN age < 18 THEN 18 WHEN age > 90 THEN 90 ELSE age END // 10 * 10 AS INTEGER)
               AS age_band,
           category, sum(revenue) AS total, count(DISTINCT customer_id) AS buyers
    FROM lines
    LEFT JOIN store_customers USING (customer_id)
    GROUP BY age_band, category
)
SELECT age_band, category, CAST(total AS DOUBLE) AS revenue, buyers,
       revenue / CAST(nullif(sum(total) OVER (PARTITION BY age_band), 0) AS DOUBLE) AS band_share
FROM bands
