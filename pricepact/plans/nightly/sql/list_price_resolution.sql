WITH wanted AS (
    SELECT material_matnr, price_list_pltypd, test_date,
           bool_or(conditn_pricing_date_kdatu <> '00000000') AS frozen
    FROM agreement_terms WHERE calculation_type_krech = 'A' GROUP BY ALL
), found AS (
    SELECT DISTINCT w.*, p.condition_record_no_knumh, p.source
    FROM wanted w JOIN price_records p USING (material_matnr, price_list_pltypd)
    WHERE test_date BETWEEN valid_from_datab AND valid_to_datbi
), main AS (
    SELECT * FROM found
    WHERE source = CASE WHEN price_list_pltypd IN ('L', 'A', 'B') THEN 'A729' ELSE 'A942' END
), archive AS (
    SELECT * FROM found WHERE source = 'A944' AND frozen
)
SELECT material_matnr, price_list_pltypd, test_date,
       coalesce(m.condition_record_no_knumh, a.condition_record_no_knumh)
           AS condition_record_no_knumh,
       coalesce(m.source, a.source) AS r_source
FROM main m FULL JOIN archive a USING (material_matnr, price_list_pltypd, test_date)
