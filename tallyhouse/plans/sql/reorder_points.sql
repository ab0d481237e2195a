-- The stock that each product needs to last a lead time of 14 days, from the last 90 days of sales.
WITH days AS (
    SELECT product_id, sum(quantity) AS units
    FROM store_orders
    WHERE quantity > 0 AND order_date >= TIMESTAMP '2025-10-03' AND order_date < TIMESTAMP '2026-01-01'
    GROUP BY product_id, CAST(order_date AS DATE)
),
demand AS (
    SELECT product_id, stock, coalesce(sum(units), 0) AS total, coalesce(sum(units * units), 0) AS squares
    FROM store_products
    LEFT JOIN days USING (product_id)
    GROUP BY product_id, stock
)
SELECT product_id, stock, total / 90 AS daily_units,
       sqrt((90 * squares - total * total) / (90 * 89)) AS daily_deviation,
       CAST(ceil(total * 14 / 90 + daily_deviation * (1.6448536269514715e0 * sqrt(14))) AS BIGINT) AS reorder_point,
       CASE WHEN stock IS NOT NULL THEN greatest(reorder_point - stock, 0) END AS shortfall
FROM demand
