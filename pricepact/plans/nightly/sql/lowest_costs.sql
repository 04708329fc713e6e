SELECT sales_deal_knumaag, material_matnr, min(piece_cost) AS piece_cost,
       min(exact_cost) AS exact_cost
FROM piece_costs
WHERE sales_deal_knumaag IS NOT NULL AND material_matnr IS NOT NULL
GROUP BY ALL
