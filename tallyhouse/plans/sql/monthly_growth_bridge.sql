-- Each month's revenue by new, returned, continuing and lost customers.
WITH lines AS (
    SELECT o.*, p.category, o.quantity * CAST(p.price AS DECIMAL(24, 2)) AS revenue
    FROM store_orders o
    JOIN store_products p USING (product_id)
),
activity AS (
    SELECT customer_id, strftime(order_date, '%Y-%m') AS year_month, sum(revenue) AS spent,
           dense_rank() OVER (ORDER BY year_month) AS month_no,
           row_number() OVER (PARTITION BY customer_id ORDER BY year_month) = 1 AS is_new
    FROM lines
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND revenue IS NOT NULL
    GROUP BY customer_id, year_month
),
compared AS (
    SELECT coalesce(a.month_no, b.month_no + 1) AS month_no, a.year_month, a.is_new, a.spent,
           b.spent AS earlier
    FROM activity a
    FULL JOIN activity b ON a.customer_id = b.customer_id AND a.month_no = b.month_no + 1
)
SELECT max(year_month) AS year_month, CAST(sum(spent) AS DOUBLE) AS monthly_revenue,
       CAST(coalesce(sum(spent) FILTER (is_new), 0) AS DOUBLE) AS new_revenue,
       CAST(coalesce(sum(spent) FILTER (NOT is_new AND earlier IS NULL), 0) AS DOUBLE)
           AS returned_revenue,
       CAST(coalesce(sum(spent - earlier), 0) AS DOUBLE) AS continuing_change,
       CAST(coalesce(sum(earlier) FILTER (spent IS NULL), 0) AS DOUBLE) AS lost_revenue
FROM compared
GROUP BY month_no
HAVING count(spent) > 0
