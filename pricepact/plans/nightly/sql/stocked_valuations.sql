WITH site AS (SELECT material_matnr, unnest(plants, recursive := true) FROM materials),
pair AS (
    SELECT v.material_matnr, plant_werks, standard_price_stprs, price_unit_peinh, mrp_type_dismm
    FROM stock_valuations v
    JOIN site s ON s.material_matnr = v.material_matnr AND s.plant_werks = v.valuation_area_bwkey
    WHERE standard_price_stprs <> 0 AND mrp_type_dismm NOT IN ('ND', 'ZD')
), common AS (
    SELECT material_matnr, price_unit_peinh AS common_per_stock FROM pair
    GROUP BY material_matnr, price_unit_peinh
    QUALIFY row_number() OVER (
        PARTITION BY material_matnr ORDER BY count(*) DESC, price_unit_peinh DESC NULLS LAST) = 1
)
SELECT * FROM pair JOIN common USING (material_matnr)
