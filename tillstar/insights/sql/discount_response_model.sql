-- The normal equations in whole numbers, with the discount in hundredths, solved by Cramer's rule.
WITH points AS (
    SELECT product, (discount * 100)::HUGEINT AS x, (isodow(order_date) >= 6)::HUGEINT AS w, quantity::HUGEINT AS y
    FROM fact_sales JOIN dim_product USING (product_id)
    WHERE quantity > 0 AND unit_price > 0
), moments AS (
    SELECT
        product, count(*) AS lines, avg(x) AS mean_x, avg(w) AS mean_w, avg(y) AS mean_y,
        lines * sum(x * x) - sum(x) * sum(x) AS xx,
        lines * sum(w * w) - sum(w) * sum(w) AS ww,
        lines * sum(x * w) - sum(x) * sum(w) AS xw,
        lines * sum(x * y) - sum(x) * sum(y) AS xy,
        lines * sum(w * y) - sum(w) * sum(y) AS wy,
        min(y) < max(y) AS varies
    FROM points
    GROUP BY product
    HAVING lines >= 30
), solved AS (
    SELECT
        *,
        CASE WHEN varies THEN nullif(xx * ww - xw * xw, 0) END AS determinant,
        (xy * ww - wy * xw) / determinant AS per_hundredth,
        (wy * xx - xy * xw) / determinant AS weekend_effect
    FROM moments
)
SELECT
    product, lines, mean_y - per_hundredth * mean_x - weekend_effect * mean_w AS intercept,
    per_hundredth * 100 AS discount_effect, weekend_effect
FROM solved
