SELECT project_id, customer_kunnr, sales_deal_knumaag, customer_eligibility_type,
       delivering_plant_vwerk, zone_zzone, sales_office_vkbur
FROM selected_customer_rows
