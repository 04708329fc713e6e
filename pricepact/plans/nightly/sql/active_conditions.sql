SELECT source, condition_record_no_knumh, sales_deal_knumaag, condition_type_kschl,
       valid_from_datab, valid_to_datbi, material_matnr, main_group_prodh1, group_prodh2,
       subgroup_prodh3, vendor_hierarchy_1_zzvendh1, vendor_hierarchy_2_zzvendh2,
       price_list_pltypd, conditn_pricing_date_kdatu
FROM agreement_conditions
WHERE sales_organization_vkorg = '1000' AND $run_day BETWEEN valid_from_datab AND valid_to_datbi
  AND (source IN ('A524', 'A528', 'A529', 'A530') AND shipment_category_zzshiptype = 'S'
       OR source IN ('A525', 'A526', 'A527', 'A587') AND condition_type_kschl <> 'Z012'
       OR source = 'A586')
