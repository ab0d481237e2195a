-- One row per order and fault.
WITH tested AS (
    SELECT order_id, copies,
           copies > 1 AS repeated,
           o.customer_id IS NULL OR o.product_id IS NULL OR quantity IS NULL OR order_date IS NULL
               AS missing_value,
           o.customer_id IS NOT NULL AND c.customer_id IS NULL AS unknown_customer,
           o.product_id IS NOT NULL AND p.product_id IS NULL AS unknown_product,
           quantity NOT BETWEEN 1 AND 5 AS bad_quantity,
           order_date NOT BETWEEN TIMESTAMP '2021-01-01' AND TIMESTAMP '2026-01-01' AS out_of_period,
           order_date < registration_date AS before_registration
    FROM (SELECT *, count(*) AS copies FROM store_orders GROUP BY ALL) o
    LEFT JOIN store_customers c ON c.customer_id = o.customer_id
    LEFT JOIN store_products p ON p.product_id = o.product_id
)
SELECT order_id, fault, copies
FROM tested
UNPIVOT (found FOR fault IN (repeated, missing_value, unknown_customer, unknown_product,
                             bad_quantity, out_of_period, before_registration))
WHERE found
