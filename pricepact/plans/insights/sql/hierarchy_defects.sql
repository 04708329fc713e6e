SELECT e.customer_kunnr,
       count(DISTINCT nullif(higherlevel_customer_hkunnr, ''))::INTEGER AS parent_count,
       CASE WHEN bool_or(higherlevel_customer_hkunnr = '') THEN 1 ELSE (
           SELECT 1 + min(distance) FROM hierarchy_closure c
           JOIN hierarchy_edges r ON r.customer_kunnr = c.ancestor_kunnr
           WHERE c.customer_kunnr = e.customer_kunnr AND r.higherlevel_customer_hkunnr = '')
       END::INTEGER AS depth,
       coalesce(bool_or(higherlevel_customer_hkunnr = e.customer_kunnr), false) OR EXISTS (
           SELECT 1 FROM hierarchy_closure up JOIN hierarchy_closure back
               ON back.customer_kunnr = up.ancestor_kunnr
                   AND back.ancestor_kunnr = up.customer_kunnr
           WHERE up.customer_kunnr = e.customer_kunnr) AS in_cycle,
       e.customer_kunnr IN (SELECT customer_kunnr FROM customer_accounts) AS has_account
FROM hierarchy_edges e WHERE e.customer_kunnr <> '' GROUP BY e.customer_kunnr
