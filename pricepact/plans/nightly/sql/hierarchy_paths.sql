WITH node AS (
    SELECT customer_kunnr AS id, higherlevel_customer_hkunnr AS parent, name_name1 AS name,
           group_key_konzs AS grp_key, account_group_ktokd AS acct_grp
    FROM hierarchy_edges JOIN customer_accounts USING (customer_kunnr)
)
SELECT a.id AS level_1_customer_kunnr, a.name AS level_1_name,
       a.grp_key AS level_1_grp_key, a.acct_grp AS level_1_acct_grp,
       b.id AS level_2_customer_kunnr, b.name AS level_2_name,
       b.grp_key AS level_2_grp_key, b.acct_grp AS level_2_acct_grp,
       c.id AS level_3_customer_kunnr, c.name AS level_3_name,
       c.grp_key AS level_3_grp_key, c.acct_grp AS level_3_acct_grp,
       d.id AS level_4_customer_kunnr, d.name AS level_4_name,
       d.grp_key AS level_4_grp_key, d.acct_grp AS level_4_acct_grp,
       e.id AS level_5_customer_kunnr, e.name AS level_5_name,
       e.grp_key AS level_5_grp_key, e.acct_grp AS level_5_acct_grp,
       coalesce(nullif(e.id, ''), nullif(d.id, ''), nullif(c.id, ''), nullif(b.id, ''), a.id)
           AS customer_kunnr
FROM node a
LEFT JOIN node b ON b.parent = a.id
LEFT JOIN node c ON c.parent = b.id
LEFT JOIN node d ON d.parent = c.id
LEFT JOIN node e ON e.parent = d.id
WHERE a.parent = ''
