SELECT 'invoice_extract_build' AS job, count(*) AS row_count,
       count(DISTINCT material_matnr) AS key_count
FROM invoice_extract
UNION ALL SELECT 'hierarchy_edges', count(*), count(DISTINCT customer_kunnr) FROM hierarchy_edges
UNION ALL SELECT 'pricing_hierarchy_build', count(*), count(DISTINCT customer_kunnr)
FROM hierarchy_paths
UNION ALL SELECT 'customer_eligibility_build', count(*), count(DISTINCT customer_kunnr)
FROM customer_eligibility
UNION ALL SELECT 'material_eligibility_build', count(*), count(DISTINCT material_matnr)
FROM material_eligibility
UNION ALL SELECT 'stock_cost_build', count(*), count(DISTINCT material_matnr) FROM stock_cost
UNION ALL SELECT 'material_descriptions_build', count(*), count(DISTINCT material_matnr)
FROM material_descriptions
