-- The ten products with the most units in each four weeks from a Monday.
WITH windowed AS (
    SELECT product_id, quantity,
           CAST(date_trunc('week', order_date) AS DATE) - unnest([0, 7, 14, 21]) AS window_start
    FROM store_orders
    WHERE product_id IS NOT NULL AND quantity IS NOT NULL AND order_date IS NOT NULL
)
SELECT window_start, CAST(row_number() OVER best AS INTEGER) AS "position", product_id,
       CAST(sum(quantity) AS BIGINT) AS units_sold
FROM windowed
GROUP BY window_start, product_id
WINDOW best AS (PARTITION BY window_start ORDER BY sum(quantity) DESC, product_id)
QUALIFY "position" <= 10
