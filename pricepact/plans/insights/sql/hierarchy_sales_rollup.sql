WITH member AS (
    SELECT ancestor_kunnr AS node, customer_kunnr AS id FROM hierarchy_closure
    UNION SELECT customer_kunnr, customer_kunnr FROM hierarchy_edges
    UNION SELECT higherlevel_customer_hkunnr, higherlevel_customer_hkunnr FROM hierarchy_edges
)
SELECT node AS customer_kunnr, count(DISTINCT id) AS member_count,
       coalesce(sum(net_value_netwr) FILTER (id = node), 0)::DECIMAL(25, 2) AS own_value,
       coalesce(sum(net_value_netwr), 0)::DECIMAL(25, 2) AS total_value,
       coalesce(sum(net_value_netwr) FILTER (sales_deal_knumaag <> ''), 0)::DECIMAL(25, 2)
           AS agreement_value
FROM member LEFT JOIN current_invoice_lines l ON l.customer_kunnr = id
WHERE node <> '' GROUP BY node
