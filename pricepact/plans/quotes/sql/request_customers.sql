WITH listed AS (
    SELECT project_id, mode, lpad(line, 10, '0') AS number
    FROM (SELECT project_id, mode, unnest(customer_file) AS line FROM accepted_requests)
    WHERE line <> ''
)
SELECT project_id, number AS customer_kunnr FROM listed WHERE mode = 'customers'
UNION ALL
SELECT project_id,
       lpad(coalesce(nullif(d.customer_kunnr, ''), nullif(c.customer_kunnr, ''),
                     nullif(b.customer_kunnr, ''), nullif(a.customer_kunnr, ''), number), 10, '0')
FROM listed
LEFT JOIN hierarchy_edges a ON a.higherlevel_customer_hkunnr = number
LEFT JOIN hierarchy_edges b ON b.higherlevel_customer_hkunnr = a.customer_kunnr
LEFT JOIN hierarchy_edges c ON c.higherlevel_customer_hkunnr = b.customer_kunnr
LEFT JOIN hierarchy_edges d ON d.higherlevel_customer_hkunnr = c.customer_kunnr
WHERE mode = 'hierarchies'
