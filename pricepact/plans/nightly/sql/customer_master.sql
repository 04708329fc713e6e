WITH account AS (SELECT *, unnest(sales_areas, recursive := true) FROM customer_accounts)
SELECT a.customer_kunnr, a.name_name1, a.account_group_ktokd, a.customer_classific_kukla,
       a.vertical_mkt_attrib_zzbran6, a.customer_market_zzmarket, a.customer_submarket_zzsubmarket,
       a.delivering_plant_vwerk, a.sales_district_bzirk, a.sales_office_vkbur,
       coalesce(z.parent_zone, p.zone_zzone) AS zone_zzone,
       d.description AS district_name_bztxt, v.description AS vertical_mkt_desc,
       c.description AS cot_desc, m.description AS customer_market_description,
       s.description AS customer_submarket_description
FROM account a
LEFT JOIN code_texts p ON p.kind = 'location' AND p.code = a.delivering_plant_vwerk
LEFT JOIN zone_parents z ON z.zone_zzone = p.zone_zzone
LEFT JOIN code_texts d ON d.kind = 'district' AND d.code = a.sales_district_bzirk
LEFT JOIN code_texts v ON v.kind = 'vertical_market' AND v.code = a.vertical_mkt_attrib_zzbran6
LEFT JOIN code_texts c ON c.kind = 'cot' AND c.code = a.customer_classific_kukla
LEFT JOIN code_texts m ON m.kind = 'customer_market' AND m.code = a.customer_market_zzmarket
LEFT JOIN code_texts s
    ON s.kind = 'customer_submarket' AND s.code = a.customer_submarket_zzsubmarket
WHERE a.sales_organization_vkorg = '1000'
