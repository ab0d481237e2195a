-- Least squares per category, by regressing on what rating leaves of price.
WITH points AS (
    SELECT category, ln(price) AS cost, rating, ln(1 + count(order_id)) AS demand
    FROM store_products
    LEFT JOIN store_orders USING (product_id)
    WHERE price > 0 AND rating BETWEEN 1 AND 5
    GROUP BY product_id, category, price, rating
),
residuals AS (
    SELECT *, cost - rating * regr_slope(cost, rating) OVER (PARTITION BY category) AS own_cost
    FROM points
),
fits AS (
    SELECT category, count(*) AS products, avg(demand) AS demand_mean, avg(cost) AS cost_mean,
           avg(rating) AS rating_mean,
           CASE WHEN min(rating) < max(rating) AND min(cost) < max(cost)
                 AND regr_r2(cost, rating) < 1 - 1e-12
                THEN regr_slope(demand, own_cost) FILTER (isfinite(own_cost)) END AS price_elasticity,
           regr_slope(demand, rating) - price_elasticity * regr_slope(cost, rating) AS rating_effect
    FROM residuals
    GROUP BY category
)
SELECT category, products,
       demand_mean - price_elasticity * cost_mean - rating_effect * rating_mean AS intercept,
       price_elasticity, rating_effect
FROM fits
WHERE products >= 5
