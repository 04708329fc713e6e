SELECT m.*, r.calculation_type_krech, r.pricing_unit_kpein, r.rate_kbetr,
       CASE WHEN r.calculation_type_krech = 'A' THEN r.rate_kbetr * 0.001 END::DECIMAL(11, 5)
           AS percentage,
       CASE WHEN r.calculation_type_krech <> 'A' THEN NULL
            WHEN m.conditn_pricing_date_kdatu = '00000000' THEN $run_day
            ELSE m.conditn_pricing_date_kdatu END AS test_date
FROM condition_material_matches m JOIN agreement_rates r USING (condition_record_no_knumh)
