-- Prices are compared as fractions of whole numbers: cents times the common unit, over the unit.
WITH priced AS (
    SELECT *,
           (standard_price_stprs * 100)::HUGEINT * common_per_stock * sign(price_unit_peinh) AS n,
           abs(price_unit_peinh)::HUGEINT AS d
    FROM stocked_valuations WHERE n > 0
), middle AS (
    SELECT material_matnr, list({'n': n, 'd': d} ORDER BY n / d) AS prices,
           prices[(count(*) + 1) // 2] AS lo, prices[count(*) // 2 + 1] AS hi
    FROM priced GROUP BY material_matnr HAVING count(*) >= 3
), usual AS (
    SELECT material_matnr, lo.n * hi.d + hi.n * lo.d AS median_n, 2 * lo.d * hi.d AS median_d
    FROM middle
)
SELECT material_matnr, plant_werks, n / d / 100 AS standard_price_stprs, common_per_stock,
       median_n / median_d / 100 AS median_price, (n / d) / (median_n / median_d) AS price_ratio
FROM priced JOIN usual USING (material_matnr)
WHERE n * median_d > 3 * median_n * d OR 3 * n * median_d < median_n * d
