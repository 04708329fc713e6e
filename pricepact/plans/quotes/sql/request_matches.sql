SELECT project_id, sales_deal_knumaag, customer_kunnr, customer_eligibility_type,
       delivering_plant_vwerk, material_matnr, eligibility_type, pricing_unit_kpein, net_rate
FROM whole_matches
