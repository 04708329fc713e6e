WITH reached AS (
    SELECT term,
           max(CASE WHEN r.calculation_type_krech IS NULL THEN 1
                    WHEN r.calculation_type_krech = 'A' AND p.price IS NULL THEN 2 ELSE 3 END)
                        AS stage
    FROM admitted_materials m
    LEFT JOIN agreement_rates r ON r.condition_record_no_knumh = term.condition_record_no_knumh
    LEFT JOIN resolved_list_prices p
        ON p.material_matnr = m.material_matnr AND p.price_list_pltypd = term.price_list_pltypd
        AND p.test_date = if(term.conditn_pricing_date_kdatu = '00000000', $run_day,
                             term.conditn_pricing_date_kdatu)
    GROUP BY term
), screened AS (
    SELECT c.source, c.sales_deal_knumaag,
           CASE WHEN (sales_organization_vkorg = '1000') IS NOT TRUE THEN 'other_organization'
                WHEN ($run_day BETWEEN valid_from_datab AND valid_to_datbi) IS NOT TRUE
                    THEN 'not_in_force'
                WHEN (source IN ('A524', 'A528', 'A529', 'A530')
                    AND shipment_category_zzshiptype = 'S'
                      OR source IN ('A525', 'A526', 'A527', 'A587')
                          AND condition_type_kschl <> 'Z012'
                      OR source = 'A586') IS NOT TRUE THEN 'source_rule'
                ELSE coalesce(['no_rate', 'no_list_price', 'published'][stage], 'no_material')
           END AS outcome
    FROM agreement_conditions c LEFT JOIN reached ON to_json(term) = to_json(c)
)
SELECT source, outcome, count(*) AS row_count, count(DISTINCT sales_deal_knumaag) AS agreement_count
FROM screened GROUP BY ALL
