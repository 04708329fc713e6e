SELECT material_matnr, manufacturer_mfrnr,
       substring(product_hierarchy_prdha, 1, 5) AS main_group_prodh1,
       substring(product_hierarchy_prdha, 6, 2) AS group_prodh2,
       substring(product_hierarchy_prdha, 11, 2) AS subgroup_prodh3,
       vendor_hierarchy_1_zzvendh1, vendor_hierarchy_2_zzvendh2
FROM materials
