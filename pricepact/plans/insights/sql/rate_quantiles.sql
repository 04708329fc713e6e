SELECT material_matnr, len(costs) AS pair_count, costs[(len(costs) + 9) // 10] AS p10_cost,
       costs[(len(costs) + 1) // 2] AS p50_cost, costs[(9 * len(costs) + 9) // 10] AS p90_cost
FROM (SELECT material_matnr, list(piece_cost ORDER BY piece_cost) AS costs
      FROM piece_costs JOIN customer_eligibility USING (sales_deal_knumaag)
      WHERE material_matnr IS NOT NULL GROUP BY ALL)
