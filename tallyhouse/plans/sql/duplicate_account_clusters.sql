-- Accounts chained by a shared email, or a shared name, city and country.
WITH RECURSIVE accounts AS (
    SELECT customer_id,
           nullif(lower(trim(email, ' ')), '') AS email, nullif(lower(trim(name, ' ')), '') AS name,
           nullif(lower(trim(city, ' ')), '') AS city, nullif(lower(trim(country, ' ')), '') AS country
    FROM store_customers
),
links AS (
    SELECT customer_id AS a, min(customer_id) OVER (PARTITION BY email) AS b
    FROM accounts
    WHERE email IS NOT NULL
    UNION
    SELECT customer_id, min(customer_id) OVER (PARTITION BY name, city, country)
    FROM accounts
    WHERE name IS NOT NULL AND city IS NOT NULL AND country IS NOT NULL
),
edges AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reached(origin, customer_id) AS (
    SELECT customer_id, customer_id FROM accounts
    UNION
    SELECT origin, b FROM reached JOIN edges ON a = customer_id WHERE b > origin
)
SELECT customer_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached
GROUP BY customer_id
