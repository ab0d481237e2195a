-- Revenue with a row per month and a column per category.
WITH lines AS (
    SELECT o.*, p.category, o.quantity * CAST(p.price AS DECIMAL(24, 2)) AS revenue
    FROM store_orders o
    JOIN store_products p USING (product_id)
),
spelled AS (
    SELECT strftime(order_date, '%Y-%m') AS year_month, coalesce(revenue, 0) AS revenue,
           translate(trim(coalesce(category, ''), ' '),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name
    FROM lines
)
SELECT year_month,
       CAST(sum(if(name = 'electronics', revenue, 0)) AS DOUBLE) AS electronics,
       CAST(sum(if(name = 'apparel', revenue, 0)) AS DOUBLE) AS apparel,
       CAST(sum(if(name = 'home & garden', revenue, 0)) AS DOUBLE) AS home_garden,
       CAST(sum(if(name = 'sports', revenue, 0)) AS DOUBLE) AS sports,
       CAST(sum(if(name = 'health & beauty', revenue, 0)) AS DOUBLE) AS health_beauty,
       CAST(sum(if(name = 'toys', revenue, 0)) AS DOUBLE) AS toys,
       CAST(sum(if(name = 'automotive', revenue, 0)) AS DOUBLE) AS automotive,
       CAST(sum(if(name = 'grocery', revenue, 0)) AS DOUBLE) AS grocery,
       CAST(sum(if(name IN ('electronics', 'apparel', 'home & garden', 'sports', 'health & beauty',
                            'toys', 'automotive', 'grocery'), 0, revenue)) AS DOUBLE)
           AS other_categories
FROM spelled
GROUP BY year_month
