WITH matched AS (
    SELECT DISTINCT project_id, customer_kunnr, sales_office_vkbur, delivering_plant_vwerk,
           name_name1, customer_classific_kukla, vertical_mkt_attrib_zzbran6,
           customer_market_zzmarket, customer_submarket_zzsubmarket, sales_district_bzirk
    FROM whole_matches JOIN accepted_requests USING (project_id)
    WHERE report_options[2] = '1'
)
SELECT project_id, customer_kunnr, sales_office_vkbur, delivering_plant_vwerk, name_name1,
       c.description AS class_of_trade, v.description AS vertical_market,
       m.description AS customer_market, s.description AS customer_submarket,
       d.description AS district
FROM matched
LEFT JOIN code_texts c ON c.kind = 'cot' AND c.code = customer_classific_kukla
LEFT JOIN code_texts v ON v.kind = 'vertical_market' AND v.code = vertical_mkt_attrib_zzbran6
LEFT JOIN code_texts m ON m.kind = 'customer_market' AND m.code = customer_market_zzmarket
LEFT JOIN code_texts s ON s.kind = 'customer_submarket' AND s.code = customer_submarket_zzsubmarket
LEFT JOIN code_texts d ON d.kind = 'district' AND d.code = sales_district_bzirk
