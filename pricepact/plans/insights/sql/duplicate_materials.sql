WITH RECURSIVE keyed AS (
    SELECT material_matnr AS id, nullif(manufacturer_mfrnr, '') AS supplier,
           nullif(upper(regexp_replace(manufacturer_part_no_mfrpn, '[^A-Za-z0-9]', '', 'g')), '')
               AS part,
           nullif(eanupc_ean11, '') AS barcode
    FROM materials WHERE material_matnr IS NOT NULL
), link AS (
    SELECT a.id AS here, b.id AS there FROM keyed a JOIN keyed b USING (supplier, part)
    UNION SELECT a.id, b.id FROM keyed a JOIN keyed b USING (barcode)
), reach AS (
    SELECT here AS start, there AS tip FROM link
    UNION SELECT start, there FROM reach JOIN link ON here = tip
)
SELECT start AS material_matnr, min(tip) AS lead_matnr, count(*) AS cluster_size
FROM reach GROUP BY ALL HAVING count(*) > 1
