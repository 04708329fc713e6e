SELECT DISTINCT project_id, material_matnr,
       CASE WHEN NOT EXISTS (SELECT 1 FROM materials m WHERE m.material_matnr = r.material_matnr)
                THEN 'unknown_material'
            WHEN NOT EXISTS (SELECT 1 FROM condition_material_matches m
                             WHERE m.material_matnr = r.material_matnr) THEN 'no_condition'
            WHEN NOT EXISTS (SELECT 1 FROM material_eligibility m
                             WHERE m.material_matnr = r.material_matnr) THEN 'not_priced'
            WHEN project_id NOT IN (SELECT project_id FROM request_eligibility)
                THEN 'no_eligible_customer'
            ELSE 'other_customers_only' END AS reason
FROM request_materials r ANTI JOIN request_matches USING (project_id, material_matnr)
