-- A label from the first words of each product's name and category.
WITH first_words AS (
    SELECT product_id, regexp_extract_all(product_name, '[^\pZ\t\n\v\f\r\x{85}]+')[1] AS word,
           regexp_extract_all(category, '[^\pZ\t\n\v\f\r\x{85}]+')[1] AS shelf
    FROM store_products
)
SELECT product_id, upper(word[1]) || lower(word[2:]) || ' ' || shelf AS label
FROM first_words
