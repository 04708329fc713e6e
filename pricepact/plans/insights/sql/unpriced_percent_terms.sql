SELECT material_matnr, price_list_pltypd, test_date,
       CASE WHEN material_matnr || price_list_pltypd || test_date IS NULL THEN 'incomplete'
            WHEN resolved THEN 'no_rate' ELSE 'no_record' END AS reason,
       count(*) AS term_count, count(DISTINCT sales_deal_knumaag) AS agreement_count
FROM agreement_terms
ANTI JOIN resolved_list_prices USING (material_matnr, price_list_pltypd, test_date)
LEFT JOIN (SELECT DISTINCT material_matnr, price_list_pltypd, test_date, true AS resolved
           FROM list_price_resolution) USING (material_matnr, price_list_pltypd, test_date)
WHERE calculation_type_krech = 'A' GROUP BY ALL
