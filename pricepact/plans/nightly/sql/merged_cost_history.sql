WITH valuation AS (
    SELECT * FROM stock_valuations
    WHERE material_matnr IS NOT NULL AND valuation_area_bwkey IS NOT NULL
      AND standard_price_stprs > 0 AND price_unit_peinh > 0
    QUALIFY row_number() OVER (PARTITION BY material_matnr, valuation_area_bwkey ORDER BY
        (standard_price_stprs * 100)::HUGEINT * 100000000000000000000 // price_unit_peinh,
        price_unit_peinh DESC) = 1
), judged AS (
    SELECT h.*,
           (h.material_matnr || h.valuation_area_bwkey IS NOT NULL
            AND $run_day BETWEEN valid_from_datab AND valid_to_datbi) IS TRUE AS is_open,
           (h.price_unit_peinh > 0 AND h.standard_price_stprs * v.price_unit_peinh
                                       = v.standard_price_stprs * h.price_unit_peinh) IS TRUE AS same
    FROM stock_cost_history h LEFT JOIN valuation v USING (material_matnr, valuation_area_bwkey)
)
SELECT material_matnr, valuation_area_bwkey, valid_from_datab,
       if(is_open AND NOT same, strftime(strptime($run_day, '%Y%m%d') - INTERVAL 1 DAY, '%Y%m%d'),
          valid_to_datbi) AS valid_to_datbi,
       standard_price_stprs, price_unit_peinh
FROM judged WHERE same OR NOT is_open OR valid_from_datab <> $run_day
UNION
SELECT material_matnr, valuation_area_bwkey, $run_day, '99991231', standard_price_stprs,
       price_unit_peinh
FROM valuation
ANTI JOIN (SELECT * FROM judged WHERE is_open AND same) USING (material_matnr, valuation_area_bwkey)
