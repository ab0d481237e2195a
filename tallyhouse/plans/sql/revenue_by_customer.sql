-- Every customer's spend and share of all revenue.
WITH lines AS (
    SELECT o.*, p.category, o.quantity * CAST(p.price AS DECIMAL(24, 2)) AS revenue
    FROM store_orders o
    JOIN store_products p USING (product_id)
)
SELECT customer_id, CAST(sum(revenue) AS DOUBLE) AS total_spend,
       CAST(sum(quantity) AS BIGINT) AS units_bought,
       total_spend / CAST(nullif(sum(sum(revenue)) OVER (), 0) AS DOUBLE) AS spend_share
FROM lines
GROUP BY customer_id
