WITH open_to_all AS (
    SELECT material_matnr, min(rate_kbetr::DOUBLE / pricing_unit_kpein) AS open_cost,
           min((rate_kbetr * 100)::HUGEINT * 100000000000000000000 // pricing_unit_kpein) AS exact
    FROM material_costs
    WHERE (cost_kind = 'net' OR cost_kind = 'list' AND price_list_pltypd = 'L')
      AND rate_kbetr > 0 AND pricing_unit_kpein > 0
    GROUP BY ALL
)
SELECT sales_deal_knumaag, material_matnr, piece_cost AS agreed_cost, open_cost,
       piece_cost / open_cost AS cost_ratio
FROM lowest_costs JOIN open_to_all USING (material_matnr)
WHERE exact_cost > exact
