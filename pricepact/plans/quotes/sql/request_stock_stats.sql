SELECT project_id, material_matnr, min(standard_price_stprs) AS min_stock_price,
       avg(standard_price_stprs) AS avg_stock_price, max(standard_price_stprs) AS max_stock_price,
       common_per_stock
FROM (SELECT DISTINCT * FROM request_materials)
JOIN stock_cost USING (material_matnr)
JOIN (SELECT DISTINCT project_id, delivering_plant_vwerk AS plant_werks FROM request_matches)
    USING (project_id, plant_werks)
GROUP BY ALL
