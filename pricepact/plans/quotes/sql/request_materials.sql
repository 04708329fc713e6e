SELECT project_id, lpad(line, 18, '0') AS material_matnr
FROM (SELECT project_id, unnest(material_file) AS line FROM accepted_requests)
WHERE line <> ''
