SELECT material_matnr,
       avg(rate_kbetr) FILTER (price_list_pltypd = 'SD') AS sd_cost,
       avg(rate_kbetr) FILTER (price_list_pltypd = 'L') AS l_cost,
       avg(rate_kbetr) FILTER (price_list_pltypd = 'A') AS a_cost,
       avg(rate_kbetr) FILTER (price_list_pltypd = 'B') AS b_cost
FROM material_costs WHERE cost_kind = 'list' AND price_list_pltypd IS NOT NULL GROUP BY ALL
