SELECT project_id, material_matnr, min_rate / common_per_spa AS agreed_cost,
       avg_stock_price / common_per_stock AS stock_cost, agreed_cost / stock_cost AS cost_ratio
FROM request_rate_stats JOIN request_stock_stats USING (project_id, material_matnr)
WHERE min_rate > 0 AND common_per_spa > 0 AND avg_stock_price > 0 AND common_per_stock > 0
