SELECT project_id, condition_type_desc AS condition_type_description,
       condition_type_kschl AS condition_type, customer_kunnr AS customer_number, eligibility_type,
       material_matnr AS material_number, valid_from_datab, valid_to_datbi, net_rate AS spa_rate,
       percentage AS percent_discount, price, price_list_pltypd AS price_list,
       pricing_unit_kpein AS uom, sales_deal_knumaag AS agreement_number,
       external_description_abrex AS external_description, description_botext AS description
FROM whole_matches JOIN accepted_requests USING (project_id)
WHERE report_options[4] = '1'
