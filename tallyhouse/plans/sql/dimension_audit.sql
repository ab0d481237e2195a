-- Rows, nulls and invalid values per column. A rule gives null for a null value.
WITH tested(table_name, column_name, verdicts) AS (
    SELECT 'store_customers', 'name', list(trim(name, ' ') <> '')
    FROM store_customers
    UNION ALL
    SELECT 'store_customers', 'email', list(regexp_full_match(email, '[^@ ]+@[^@ ]+'))
    FROM store_customers
    UNION ALL
    SELECT 'store_customers', 'age', list(age BETWEEN 18 AND 90)
    FROM store_customers
    UNION ALL
    SELECT 'store_customers', 'city', list(trim(city, ' ') <> '')
    FROM store_customers
    UNION ALL
    SELECT 'store_customers', 'country', list(trim(country, ' ') <> '')
    FROM store_customers
    UNION ALL
    SELECT 'store_customers', 'registration_date', list(registration_date = date_trunc('day', registration_date)
           AND registration_date BETWEEN TIMESTAMP '2021-01-01' AND TIMESTAMP '2026-01-01')
    FROM store_customers
    UNION ALL
    SELECT 'store_products', 'product_name', list(trim(product_name, ' ') <> '')
    FROM store_products
    UNION ALL
    SELECT 'store_products', 'category', list(category IN (
        'Electronics', 'Apparel', 'Home & Garden', 'Sports', 'Health & Beauty', 'Toys',
        'Automotive', 'Grocery'))
    FROM store_products
    UNION ALL
    SELECT 'store_products', 'price', list(price BETWEEN 5 AND 1200)
    FROM store_products
    UNION ALL
    SELECT 'store_products', 'stock', list(stock BETWEEN 0 AND 2000)
    FROM store_products
    UNION ALL
    SELECT 'store_products', 'rating', list(rating BETWEEN 1 AND 5)
    FROM store_products
)
SELECT table_name, column_name, coalesce(len(verdicts), 0) AS row_count,
       coalesce(len(list_filter(verdicts, lambda ok: ok IS NULL)), 0) AS null_rows,
       coalesce(len(list_filter(verdicts, lambda ok: NOT ok)), 0) AS invalid_rows
FROM tested
