WITH priced AS (
    SELECT t.* EXCLUDE (rate_kbetr, test_date), NULL::DECIMAL(11, 2) AS price,
           rate_kbetr::DECIMAL(24, 7) AS net_rate
    FROM agreement_terms t WHERE calculation_type_krech <> 'A'
    UNION ALL
    SELECT t.* EXCLUDE (rate_kbetr, test_date) REPLACE (
               t.source || '-' || p.r_source AS source,
               p.condition_record_no_knumh AS condition_record_no_knumh,
               p.calculation_type_krech AS calculation_type_krech,
               p.pricing_unit_kpein AS pricing_unit_kpein),
           p.price, (p.price::DECIMAL(20, 2) * (1 - t.percentage))::DECIMAL(24, 7)
    FROM agreement_terms t
    JOIN resolved_list_prices p USING (material_matnr, price_list_pltypd, test_date)
    WHERE t.calculation_type_krech = 'A'
)
SELECT p.*, c.description AS condition_type_desc, a.description_botext,
       a.external_description_abrex
FROM priced p
LEFT JOIN code_texts c ON c.kind = 'condition_type' AND c.code = p.condition_type_kschl
LEFT JOIN agreements a ON a.agreement_knuma = p.sales_deal_knumaag
