SELECT term.sales_deal_knumaag, m.* EXCLUDE (term), term.source, term.condition_record_no_knumh,
       term.condition_type_kschl, term.valid_from_datab, term.valid_to_datbi,
       term.price_list_pltypd, term.conditn_pricing_date_kdatu
FROM admitted_materials m
WHERE $run_day BETWEEN term.valid_from_datab AND term.valid_to_datbi
