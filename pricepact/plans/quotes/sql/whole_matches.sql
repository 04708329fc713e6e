SELECT *
FROM request_materials
JOIN material_eligibility USING (material_matnr)
JOIN selected_customer_rows USING (project_id, sales_deal_knumaag)
