WITH listed AS (SELECT row_number() OVER () AS id, * FROM materials),
entry AS (SELECT id, unnest(texts, recursive := true) FROM listed),
pair AS (
    SELECT id, z.material_description_maktx AS material_desc, e.material_description_maktx AS mfrpn
    FROM entry z JOIN entry e USING (id)
    WHERE z.language_key_spras = 'Z' AND e.language_key_spras = 'E'
)
SELECT m.material_matnr, m.manufacturer_mfrnr AS supplier_num,
       m.manufacturer_part_no_mfrpn AS mfrpn_abbreviated,
       m.material_group_matkl AS material_grp_num,
       m.product_hierarchy_prdha AS product_hierarchy,
       m.vendor_hierarchy_1_zzvendh1 AS vendor_hierarchy_1,
       m.vendor_hierarchy_2_zzvendh2 AS vendor_hierarchy_2,
       m.vendor_hierarchy_3_zzvendh3 AS vendor_hierarchy_3, m.eanupc_ean11 AS upc,
       s.description AS supplier_name, s.type_of_industry_j1kftind AS supplier_status,
       g.description AS material_grp_desc, t.description AS material_type,
       x.description AS natl_dno_code, p.material_desc, p.mfrpn, i.top_item
FROM listed m
LEFT JOIN pair p ON p.id = m.id
LEFT JOIN code_texts s ON s.kind = 'supplier' AND s.code = m.manufacturer_mfrnr
LEFT JOIN code_texts g ON g.kind = 'material_group' AND g.code = m.material_group_matkl
LEFT JOIN code_texts t ON t.kind = 'material_type' AND t.code = m.material_type_mtart
LEFT JOIN code_texts x ON x.kind = 'material_status' AND x.code = m.xplant_matl_status_mstae
LEFT JOIN top_item_codes i ON i.material_matnr = m.material_matnr
