SELECT material_matnr,
       CASE source WHEN 'A911' THEN 'net' WHEN 'A662' THEN 't3' ELSE 'list' END AS cost_kind,
       price_list_pltypd, vendor_lifnr, condition_record_no_knumh, rate_kbetr, pricing_unit_kpein
FROM price_records LEFT JOIN condition_rates USING (condition_record_no_knumh)
WHERE material_matnr IS NOT NULL AND $run_day BETWEEN valid_from_datab AND valid_to_datbi
  AND (source IN ('A729', 'A942', 'A911') OR source = 'A662' AND price_list_pltypd = 'T3')
