WITH listed AS (
    SELECT material_matnr, min(rate_kbetr::DOUBLE / pricing_unit_kpein) AS list_cost
    FROM material_costs
    WHERE cost_kind = 'list' AND price_list_pltypd = 'L'
      AND rate_kbetr > 0 AND pricing_unit_kpein > 0
    GROUP BY ALL
), agreed AS (
    SELECT material_matnr, median(piece_cost) AS agreed_cost FROM piece_costs GROUP BY ALL
)
SELECT material_matnr, right(material_matnr, 1) IN ('0', '5') AS held_out, list_cost, agreed_cost
FROM listed LEFT JOIN agreed USING (material_matnr)
