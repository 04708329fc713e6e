-- The covered materials whose condition is for the home market and passes its source's rule.
SELECT * FROM covered_materials
WHERE term.sales_organization_vkorg = '1000'
  AND CASE WHEN term.source IN ('A524', 'A528', 'A529', 'A530')
           THEN term.shipment_category_zzshiptype = 'S'
           ELSE term.source = 'A586' OR term.condition_type_kschl <> 'Z012' END
