-- How long each product's stock lasts at the rate of the last 90 days.
SELECT p.product_id, stock,
       CAST(coalesce(sum(quantity) FILTER (order_date >= TIMESTAMP '2025-10-03'), 0) AS BIGINT)
           AS units_90d,
       CASE WHEN units_90d > 0 THEN CAST(if(stock < 0, 0, stock) AS DOUBLE) * 90 / units_90d END
           AS cover_days,
       max(order_date) FILTER (quantity > 0) AS last_sold
FROM store_products p
LEFT JOIN store_orders o ON o.product_id = p.product_id AND o.order_date < TIMESTAMP '2026-01-01'
GROUP BY p.product_id, stock
