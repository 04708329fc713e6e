SELECT project_id, material_matnr, supplier_name, supplier_num, supplier_status, product_hierarchy,
       vendor_hierarchy_1, vendor_hierarchy_2, vendor_hierarchy_3, mfrpn, mfrpn_abbreviated,
       material_desc, material_grp_desc, material_grp_num, material_type, natl_dno_code, t3_cost,
       l_cost, a_cost, b_cost, sd_cost, natl_net_cost, slab_uom, min_stock_price, avg_stock_price,
       max_stock_price, common_per_stock, top_item, upc, agreement_count, rate_count, min_rate,
       avg_rate, max_rate, common_per_spa
FROM request_materials
JOIN accepted_requests USING (project_id)
LEFT JOIN material_descriptions USING (material_matnr)
LEFT JOIN request_stock_stats USING (project_id, material_matnr)
LEFT JOIN request_rate_stats USING (project_id, material_matnr)
WHERE report_options[1] = '1'
