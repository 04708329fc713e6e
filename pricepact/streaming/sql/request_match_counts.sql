SELECT project_id, status, count(sales_deal_knumaag) AS match_count,
       count(DISTINCT customer_kunnr) AS customer_count,
       count(DISTINCT material_matnr) AS material_count,
       count(DISTINCT sales_deal_knumaag) AS agreement_count
FROM request_validation LEFT JOIN request_matches USING (project_id)
GROUP BY ALL
