SELECT CASE grouping(manufacturer_mfrnr, eligibility_type)
            WHEN 0 THEN 'detail' WHEN 1 THEN 'supplier' ELSE 'total' END AS level,
       manufacturer_mfrnr, eligibility_type, count(*) AS row_count,
       count(DISTINCT sales_deal_knumaag) AS agreement_count,
       count(DISTINCT material_matnr) AS material_count, count(percentage) AS percent_rows,
       avg(percentage) AS avg_percentage
FROM material_eligibility GROUP BY ROLLUP (manufacturer_mfrnr, eligibility_type)
