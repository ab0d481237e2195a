-- The orders at 1,000 evenly spaced points of cumulative revenue.
WITH lines AS (
    SELECT o.*, p.category, o.quantity * CAST(p.price AS DECIMAL(24, 2)) AS revenue
    FROM store_orders o
    JOIN store_products p USING (product_id)
),
stretches AS (
    SELECT *, CAST(sum(order_cents) OVER (ORDER BY order_id) - order_cents AS BIGINT) AS cents_before
    FROM (SELECT DISTINCT order_id, CAST(revenue * 100 AS BIGINT) AS order_cents FROM lines)
    WHERE order_cents > 0
),
points AS (
    SELECT CAST(range AS INTEGER) AS draw_no,
           CAST((2 * range - 1) * (SELECT sum(order_cents) FROM stretches) // 2000 AS BIGINT) AS point
    FROM range(1, 1001)
)
SELECT draw_no, point, order_id, order_cents, cents_before
FROM points
JOIN stretches ON cents_before <= point AND point < cents_before + order_cents
