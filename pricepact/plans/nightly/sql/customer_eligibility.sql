WITH territory AS (
    SELECT * FROM agreement_scopes
    WHERE source = 'A518' AND sales_organization_vkorg = '1000'
      AND $run_day BETWEEN valid_from_datab AND valid_to_datbi
), ancestor AS (
    SELECT customer_kunnr, level_2_customer_kunnr AS node, '2' AS lvl FROM hierarchy_paths
    UNION ALL SELECT customer_kunnr, level_3_customer_kunnr, '3' FROM hierarchy_paths
    UNION ALL SELECT customer_kunnr, level_4_customer_kunnr, '4' FROM hierarchy_paths
)
SELECT m.*, h.sales_deal_knumaag, h.customer_valid_from, h.customer_valid_to,
       'Customer' AS customer_eligibility_type,
       NULL::VARCHAR AS hierarchy_num, NULL::VARCHAR AS hierarchy_lvl
FROM agreement_headers h
JOIN customer_master m ON m.customer_kunnr = h.customer_kunnr
WHERE h.customer_kunnr <> ''
UNION ALL
SELECT m.*, h.sales_deal_knumaag, h.customer_valid_from, h.customer_valid_to,
       'COT/District', NULL, NULL
FROM agreement_headers h
JOIN territory t USING (sales_deal_knumaag)
JOIN customer_master m ON m.customer_classific_kukla = h.customer_classific_zkukla
                      AND m.sales_district_bzirk = t.sales_district_bzirk
WHERE h.customer_classific_zkukla <> '' AND t.sales_district_bzirk <> ''
UNION ALL
SELECT m.*, h.sales_deal_knumaag, h.customer_valid_from, h.customer_valid_to,
       'COT/Sales Office', NULL, NULL
FROM agreement_headers h
JOIN territory t USING (sales_deal_knumaag)
JOIN customer_master m ON m.customer_classific_kukla = h.customer_classific_zkukla
                      AND m.sales_office_vkbur = t.sales_office_vkbur
WHERE h.customer_classific_zkukla <> '' AND t.sales_district_bzirk = ''
UNION ALL
SELECT m.*, h.sales_deal_knumaag, h.customer_valid_from, h.customer_valid_to,
       'Hierarchy', a.node, a.lvl
FROM agreement_headers h
JOIN ancestor a ON a.node = h.customer_hienr
JOIN customer_master m ON m.customer_kunnr = a.customer_kunnr
WHERE h.customer_hienr <> ''
