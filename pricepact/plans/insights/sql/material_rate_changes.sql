SELECT sales_deal_knumaag, material_matnr,
       CASE WHEN earlier.exact_cost IS NULL THEN 'added'
            WHEN later.exact_cost IS NULL THEN 'removed'
            WHEN later.exact_cost > earlier.exact_cost THEN 'up' ELSE 'down' END AS change,
       earlier.piece_cost AS old_cost, later.piece_cost AS new_cost
FROM lowest_costs@20240514 earlier
FULL JOIN lowest_costs@20240614 later USING (sales_deal_knumaag, material_matnr)
WHERE (earlier.exact_cost = later.exact_cost) IS NOT TRUE
