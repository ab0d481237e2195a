-- Every buyer's quintile of recency, frequency and spend.
WITH lines AS (
    SELECT o.*, p.category, o.quantity * CAST(p.price AS DECIMAL(24, 2)) AS revenue
    FROM store_orders o
    JOIN store_products p USING (product_id)
),
habits AS (
    SELECT customer_id,
           CAST(DATE '2026-01-01' - CAST(max(order_date) AS DATE) AS INTEGER) AS recency_days,
           count(*) AS frequency, CAST(coalesce(sum(revenue), 0) AS DOUBLE) AS total_spend,
           count(*) OVER () AS n
    FROM lines
    WHERE customer_id IS NOT NULL AND order_date < TIMESTAMP '2026-01-01'
    GROUP BY customer_id
)
SELECT customer_id, recency_days, frequency, total_spend,
       CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n AS INTEGER) AS r_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // n AS INTEGER) AS f_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY total_spend) - 1) // n AS INTEGER) AS m_score
FROM habits
