WITH offer AS (
    SELECT project_id, customer_kunnr, material_matnr, sales_deal_knumaag,
           min(net_rate::DOUBLE / pricing_unit_kpein) AS cost,
           min((net_rate * 10000000)::HUGEINT * 1000000000000000 // pricing_unit_kpein)
               AS exact_cost
    FROM request_matches WHERE net_rate > 0 AND pricing_unit_kpein > 0 GROUP BY ALL
)
SELECT project_id, customer_kunnr, material_matnr, sales_deal_knumaag, cost AS piece_cost,
       lead(cost) OVER cheapest AS runner_up_cost,
       count(*) OVER (PARTITION BY project_id, customer_kunnr, material_matnr) AS agreement_count
FROM offer
WINDOW cheapest AS (PARTITION BY project_id, customer_kunnr, material_matnr
                    ORDER BY exact_cost, sales_deal_knumaag)
QUALIFY row_number() OVER cheapest = 1
