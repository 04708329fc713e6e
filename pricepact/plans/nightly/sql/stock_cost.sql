SELECT material_matnr, plant_werks,
       standard_price_stprs::DOUBLE / nullif(price_unit_peinh, 0) * common_per_stock
           AS standard_price_stprs,
       mrp_type_dismm, common_per_stock
FROM stocked_valuations
