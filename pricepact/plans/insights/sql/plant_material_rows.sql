SELECT plant_werks, material_matnr,
       sum(count(*)) OVER (PARTITION BY plant_werks)::BIGINT AS plant_rows, count(*) AS row_count
FROM invoice_lines WHERE plant_werks IS NOT NULL AND material_matnr IS NOT NULL
GROUP BY plant_werks, material_matnr
