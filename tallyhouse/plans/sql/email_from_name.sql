-- A first.last address from every customer's name.
SELECT customer_id,
       lower(parts[1]) || if(len(parts) > 1, '.' || lower(parts[-1]), '') || '@mail.example'
           AS derived_email
FROM (SELECT *, regexp_extract_all(name, '[^\pZ\t\n\v\f\r\x{85}]+') AS parts FROM store_customers)
