SELECT DISTINCT project_id, condition_type_desc, condition_type_kschl, eligibility_type,
       description_botext, external_description_abrex, material_matnr, valid_from_datab,
       valid_to_datbi, percentage, price, price_list_pltypd, pricing_unit_kpein, sales_deal_knumaag,
       net_rate
FROM whole_matches JOIN accepted_requests USING (project_id)
WHERE report_options[3] = '1'
