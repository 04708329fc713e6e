WITH side AS (
    SELECT sales_deal_knumaag, 'customer' AS kind, customer_kunnr AS id FROM customer_eligibility
    UNION ALL SELECT sales_deal_knumaag, 'material', material_matnr FROM material_eligibility
)
SELECT sales_deal_knumaag, count(*) FILTER (kind = 'customer') AS customer_rows,
       count(*) FILTER (kind = 'material') AS material_rows,
       customer_rows * material_rows AS joined_rows,
       count(DISTINCT id) FILTER (kind = 'customer') AS customer_count,
       count(DISTINCT id) FILTER (kind = 'material') AS material_count,
       customer_count * material_count AS pair_count
FROM side WHERE sales_deal_knumaag IS NOT NULL GROUP BY sales_deal_knumaag
