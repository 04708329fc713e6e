SELECT customer_kunnr, higherlevel_customer_hkunnr
FROM hierarchy_links
WHERE custhierarchy_type_hityp = 'A' AND sales_organization_vkorg = '1000'
  AND $run_day BETWEEN valid_from_datab AND valid_to_datbi
