-- Every condition, active or not and whole in `term`, with each material that it covers.
WITH supplied AS (
    SELECT c AS term, c.source, c.vendor_hierarchy_1_zzvendh1, c.vendor_hierarchy_2_zzvendh2,
           s.manufacturer_mfrnr
    FROM agreement_conditions c
    JOIN agreement_scopes s ON s.source = 'A515' AND s.sales_deal_knumaag = c.sales_deal_knumaag
)
SELECT c AS term, m.*, 'Material' AS eligibility_type
FROM agreement_conditions c JOIN material_groupings m USING (material_matnr)
WHERE source IN ('A524', 'A586', 'A587')
UNION ALL
SELECT c, m.*, 'Product Hierarchy'
FROM agreement_conditions c
JOIN material_groupings m USING (main_group_prodh1, group_prodh2, subgroup_prodh3)
WHERE source = 'A525'
UNION ALL
SELECT c, m.*, 'Product Hierarchy Group 1/2'
FROM agreement_conditions c JOIN material_groupings m USING (main_group_prodh1, group_prodh2)
WHERE source = 'A526'
UNION ALL
SELECT c, m.*, 'Product Hierarchy Group 1'
FROM agreement_conditions c JOIN material_groupings m USING (main_group_prodh1)
WHERE source = 'A527'
UNION ALL
SELECT term, m.*, 'Vendor Hierarchy 1/2'
FROM supplied JOIN material_groupings m
    USING (manufacturer_mfrnr, vendor_hierarchy_1_zzvendh1, vendor_hierarchy_2_zzvendh2)
WHERE source IN ('A528', 'A529')
UNION ALL
SELECT term, m.*, 'Vendor Hierarchy 1'
FROM supplied JOIN material_groupings m USING (manufacturer_mfrnr, vendor_hierarchy_1_zzvendh1)
WHERE source = 'A530'
