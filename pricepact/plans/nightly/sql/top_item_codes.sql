SELECT material_matnr, max(material_group_2_mvgr2) AS top_item
FROM invoice_lines
WHERE material_matnr IS NOT NULL AND substring(created_on_erdat, 1, 4) >= '2012'
GROUP BY ALL
