-- The hierarchy is rebuilt for every day on which a line cites an agreement.
WITH line AS (
    SELECT l.*, text AS day
    FROM current_invoice_lines l LEFT JOIN real_days ON text = created_on_erdat
    WHERE sales_deal_knumaag <> ''
), node AS (
    SELECT DISTINCT day, customer_kunnr AS id, higherlevel_customer_hkunnr AS parent
    FROM hierarchy_links JOIN customer_accounts USING (customer_kunnr)
    JOIN (SELECT DISTINCT day FROM line) ON day BETWEEN valid_from_datab AND valid_to_datbi
    WHERE custhierarchy_type_hityp = 'A' AND sales_organization_vkorg = '1000'
), above AS (
    SELECT a.day, unnest([b.id, c.id, d.id]) AS node_id,
           coalesce(nullif(e.id, ''), nullif(d.id, ''), nullif(c.id, ''), nullif(b.id, ''), a.id)
               AS customer_kunnr
    FROM node a JOIN node b ON b.parent = a.id AND b.day = a.day
    LEFT JOIN node c ON c.parent = b.id AND c.day = a.day
    LEFT JOIN node d ON d.parent = c.id AND d.day = a.day
    LEFT JOIN node e ON e.parent = d.id AND e.day = a.day
    WHERE a.parent = ''
), headed AS (
    SELECT delivery_id, day, sales_deal_knumaag, m.*, h.customer_kunnr AS named_customer,
           h.customer_classific_zkukla, h.customer_hienr
    FROM line JOIN customer_master m USING (customer_kunnr)
    JOIN agreement_scopes h USING (sales_deal_knumaag)
    WHERE source = 'A516' AND sales_organization_vkorg = '1000' AND shipto_party_kunwe = ''
      AND day BETWEEN valid_from_datab AND valid_to_datbi
), eligible AS (
    SELECT delivery_id FROM headed WHERE named_customer = customer_kunnr AND named_customer <> ''
    UNION
    SELECT delivery_id FROM headed JOIN above USING (day, customer_kunnr)
    WHERE node_id = customer_hienr AND customer_hienr <> ''
    UNION
    SELECT delivery_id FROM headed h JOIN agreement_scopes t USING (sales_deal_knumaag)
    WHERE source = 'A518' AND sales_organization_vkorg = '1000'
      AND day BETWEEN valid_from_datab AND valid_to_datbi
      AND h.customer_classific_zkukla = h.customer_classific_kukla
      AND h.customer_classific_zkukla <> ''
      AND if(t.sales_district_bzirk = '', t.sales_office_vkbur = h.sales_office_vkbur,
             t.sales_district_bzirk = h.sales_district_bzirk)
), covered AS (
    SELECT delivery_id FROM line l JOIN admitted_materials m
        ON m.material_matnr = l.material_matnr AND term.sales_deal_knumaag = l.sales_deal_knumaag
    WHERE day BETWEEN term.valid_from_datab AND term.valid_to_datbi
)
SELECT billing_document_vbeln, item_posnr, sales_deal_knumaag,
       if(day IS NULL, NULL, delivery_id IN (FROM eligible)) AS customer_eligible,
       if(day IS NULL, NULL, delivery_id IN (FROM covered)) AS material_covered
FROM line
