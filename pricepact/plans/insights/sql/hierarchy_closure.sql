WITH RECURSIVE link AS (
    SELECT DISTINCT customer_kunnr AS child, higherlevel_customer_hkunnr AS parent
    FROM hierarchy_edges WHERE child <> '' AND parent <> ''
), walk AS (
    SELECT DISTINCT child AS start, child AS tip, [child] AS seen FROM link
    UNION ALL
    SELECT start, parent, list_append(seen, parent) FROM walk JOIN link ON child = tip
    WHERE NOT list_contains(seen, parent)
)
SELECT start AS customer_kunnr, tip AS ancestor_kunnr, (min(len(seen)) - 1)::INTEGER AS distance
FROM walk WHERE start <> tip GROUP BY ALL
