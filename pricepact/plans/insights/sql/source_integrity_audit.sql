WITH pointer (reference, target, keys) AS (
    VALUES
    ('agreement_conditions.sales_deal_knumaag', 'agreements',
     (SELECT list(sales_deal_knumaag) FROM agreement_conditions)),
    ('agreement_conditions.condition_record_no_knumh', 'condition_rates',
     (SELECT list(condition_record_no_knumh) FROM agreement_conditions)),
    ('price_records.condition_record_no_knumh', 'condition_rates',
     (SELECT list(condition_record_no_knumh) FROM price_records)),
    ('agreement_conditions.material_matnr', 'materials',
     (SELECT list(material_matnr) FROM agreement_conditions)),
    ('price_records.material_matnr', 'materials',
     (SELECT list(material_matnr) FROM price_records)),
    ('stock_valuations.material_matnr', 'materials',
     (SELECT list(material_matnr) FROM stock_valuations)),
    ('invoice_lines.material_matnr', 'materials',
     (SELECT list(material_matnr) FROM invoice_lines)),
    ('agreement_scopes.customer_kunnr', 'customer_accounts',
     (SELECT list(customer_kunnr) FROM agreement_scopes)),
    ('hierarchy_links.higherlevel_customer_hkunnr', 'customer_accounts',
     (SELECT list(higherlevel_customer_hkunnr) FROM hierarchy_links)),
    ('invoice_lines.customer_kunnr', 'customer_accounts',
     (SELECT list(customer_kunnr) FROM invoice_lines))
), present AS (
    SELECT 'agreements' AS target, agreement_knuma AS key, true AS found FROM agreements
    UNION SELECT 'condition_rates', condition_record_no_knumh, true FROM condition_rates
    UNION SELECT 'materials', material_matnr, true FROM materials
    UNION SELECT 'customer_accounts', customer_kunnr, true FROM customer_accounts
)
SELECT reference, count(*) FILTER (key <> '') AS checked_rows,
       count(*) FILTER (key <> '' AND found IS NULL) AS missing_rows,
       count(DISTINCT key) FILTER (key <> '' AND found IS NULL) AS missing_keys
FROM (SELECT reference, target, unnest(coalesce(keys, [''])) AS key FROM pointer)
LEFT JOIN present USING (target, key)
GROUP BY ALL
