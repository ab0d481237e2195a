-- How soon the accounts of each registration month place a first order.
WITH waits AS (
    SELECT strftime(c.registration_date, '%Y-%m') AS cohort_month,
           CAST(min(o.order_date) AS DATE) - CAST(c.registration_date AS DATE) AS wait
    FROM store_customers c
    LEFT JOIN store_orders o ON o.customer_id = c.customer_id AND o.order_date >= c.registration_date
    WHERE c.registration_date IS NOT NULL
    GROUP BY c.customer_id, c.registration_date
)
SELECT cohort_month, count(*) AS customers, count(*) - count(wait) AS never_ordered,
       count(*) FILTER (wait < 30) AS ordered_within_30_days,
       CAST(median(wait) AS DOUBLE) AS median_wait_days
FROM waits
GROUP BY cohort_month
