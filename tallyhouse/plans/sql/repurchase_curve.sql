-- The Kaplan-Meier estimate of the wait from a buyer's first order day to their second.
WITH buyers AS (
    SELECT list_sort(list(DISTINCT CAST(order_date AS DATE))) AS days
    FROM store_orders
    JOIN store_customers USING (customer_id)
    WHERE order_date >= registration_date AND order_date < TIMESTAMP '2026-01-01'
    GROUP BY customer_id
),
waits AS (
    SELECT CAST(coalesce(days[2], DATE '2025-12-31') - days[1] AS INTEGER) AS wait_days,
           count(*) AS buyers, count(days[2]) AS returned
    FROM buyers
    GROUP BY wait_days
),
exposed AS (SELECT *, CAST(sum(buyers) OVER (ORDER BY wait_days DESC) AS BIGINT) AS waiting FROM waits)
SELECT wait_days, waiting, returned,
       1 - product(1 - returned / waiting) OVER (ORDER BY wait_days) AS share_returned
FROM exposed
