WITH basket AS (
    SELECT DISTINCT * FROM request_materials SEMI JOIN materials USING (material_matnr)
), pair AS (
    SELECT a.material_matnr, b.material_matnr AS partner_matnr, count(*) AS together_count
    FROM basket a JOIN basket b USING (project_id)
    WHERE a.material_matnr <> b.material_matnr
    GROUP BY ALL HAVING count(*) >= 2
)
SELECT material_matnr,
       row_number() OVER (PARTITION BY material_matnr
                          ORDER BY together_count DESC, partner_matnr)::INTEGER AS position,
       partner_matnr, together_count, together_count / baskets AS confidence
FROM pair JOIN (SELECT material_matnr, count(*) AS baskets FROM basket GROUP BY ALL)
    USING (material_matnr)
QUALIFY position <= 5
