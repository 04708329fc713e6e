WITH RECURSIVE one_way AS (
    SELECT a.customer_kunnr AS here, b.customer_kunnr AS there
    FROM hierarchy_edges e JOIN customer_accounts a USING (customer_kunnr)
    JOIN customer_accounts b ON b.customer_kunnr = e.higherlevel_customer_hkunnr
    WHERE here <> '' AND there <> ''
    UNION
    SELECT customer_kunnr, min(customer_kunnr) OVER (PARTITION BY group_key_konzs)
    FROM customer_accounts WHERE group_key_konzs <> ''
), link AS (
    SELECT here, there FROM one_way UNION SELECT there, here FROM one_way
), reach AS (
    SELECT customer_kunnr AS start, customer_kunnr AS tip FROM customer_accounts
    UNION SELECT start, there FROM reach JOIN link ON here = tip
)
SELECT start AS customer_kunnr, min(tip) AS family_kunnr, count(*) AS family_size
FROM reach GROUP BY ALL
