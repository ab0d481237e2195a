-- Each product's purchases and the returns that match them.
WITH purchases AS (
    SELECT o.order_id, product_id, o.quantity, count(return_id) AS parcels,
           least(coalesce(sum(r.quantity), 0), o.quantity) AS units
    FROM (SELECT DISTINCT * FROM store_orders WHERE quantity > 0) o
    LEFT JOIN (SELECT DISTINCT * FROM order_returns WHERE quantity > 0) r
        ON o.order_id = r.order_id AND coalesce(return_date >= order_date, true)
    GROUP BY o.order_id, product_id, o.quantity
)
SELECT product_id, count(order_id) AS purchases,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units_bought,
       CAST(coalesce(sum(parcels), 0) AS BIGINT) AS matched_returns,
       CAST(coalesce(sum(units), 0) AS BIGINT) AS units_returned,
       sum(units) / sum(quantity) AS return_rate
FROM store_products LEFT JOIN purchases USING (product_id)
GROUP BY product_id
