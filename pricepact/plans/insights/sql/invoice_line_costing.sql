-- The material eligibility is worked out anew for the material and day of every line.
WITH line AS (
    SELECT l.*, text AS day
    FROM current_invoice_lines l JOIN real_days ON text = created_on_erdat
), term_of_day AS (
    SELECT DISTINCT day, material_matnr, term.sales_deal_knumaag, term.price_list_pltypd,
           calculation_type_krech = 'A' AS is_percent, rate_kbetr, pricing_unit_kpein,
           term.conditn_pricing_date_kdatu <> '00000000' AS frozen,
           if(NOT frozen, day, term.conditn_pricing_date_kdatu) AS test_date
    FROM (SELECT DISTINCT material_matnr, day FROM line WHERE sales_deal_knumaag <> '')
    JOIN admitted_materials m USING (material_matnr)
    JOIN agreement_rates r ON r.condition_record_no_knumh = term.condition_record_no_knumh
    WHERE day BETWEEN term.valid_from_datab AND term.valid_to_datbi
), record_of_day AS (
    SELECT day, material_matnr, price_list_pltypd, test_date, condition_record_no_knumh
    FROM (
        SELECT day, material_matnr, price_list_pltypd, test_date, bool_or(frozen) AS any_frozen
        FROM term_of_day WHERE is_percent GROUP BY ALL
    ) JOIN price_records USING (material_matnr, price_list_pltypd)
    WHERE test_date BETWEEN valid_from_datab AND valid_to_datbi
      AND (source = if(price_list_pltypd IN ('L', 'A', 'B'), 'A729', 'A942')
           OR source = 'A944' AND any_frozen)
    QUALIFY rank() OVER (PARTITION BY day, material_matnr, price_list_pltypd, test_date
                         ORDER BY source = 'A944') = 1
), agreed AS (
    SELECT day, material_matnr, sales_deal_knumaag, (net * 10000000)::HUGEINT AS amount, unit
    FROM (
        SELECT day, material_matnr, sales_deal_knumaag, rate_kbetr::DECIMAL(24, 7) AS net,
               pricing_unit_kpein AS unit
        FROM term_of_day WHERE NOT is_percent
        UNION ALL
        SELECT day, material_matnr, sales_deal_knumaag,
               (r.rate_kbetr::DECIMAL(20, 2) * (1 - t.rate_kbetr * 0.001))::DECIMAL(24, 7),
               r.pricing_unit_kpein
        FROM term_of_day t
        JOIN record_of_day USING (day, material_matnr, price_list_pltypd, test_date)
        JOIN condition_rates r USING (condition_record_no_knumh)
        WHERE is_percent AND r.condition_type_kschl = 'ZLIS'
    )
    WHERE net > 0 AND unit > 0 AND sales_deal_knumaag <> ''
    QUALIFY row_number() OVER (PARTITION BY day, material_matnr, sales_deal_knumaag
                               ORDER BY amount * 1000000000000 // unit) = 1
), stocked AS (
    SELECT delivery_id, (standard_price_stprs * 100)::HUGEINT * 100000 AS amount,
           price_unit_peinh AS unit
    FROM line JOIN stock_cost_history USING (material_matnr)
    WHERE day BETWEEN valid_from_datab AND valid_to_datbi AND amount > 0 AND unit > 0
    QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY
        (valuation_area_bwkey = plant_werks) IS NOT TRUE, amount * 1000000000000 // unit) = 1
), in_cents AS (
    SELECT line.*, s.amount / 1e7 / s.unit AS piece_cost, a.amount / 1e7 / a.unit AS agreed_cost,
           coalesce(audit.customer_eligible, false) AS eligible,
           s.amount * a.unit - a.amount * s.unit AS saving,
           sign(billed_quantity_fkimg) * (
               (abs(billed_quantity_fkimg) * if(saving < 0, 0, saving) // s.unit // a.unit + 50000)
               // 100000) AS refund,
           sign(billed_quantity_fkimg) * (
               (abs(billed_quantity_fkimg) * s.amount // s.unit + 50000) // 100000) AS outlay
    FROM line
    LEFT JOIN stocked s USING (delivery_id)
    LEFT JOIN agreed a USING (day, material_matnr, sales_deal_knumaag)
    LEFT JOIN invoice_agreement_audit audit USING (billing_document_vbeln, item_posnr)
)
SELECT billing_document_vbeln, item_posnr, created_on_erdat, customer_kunnr, material_matnr,
       sales_deal_knumaag, piece_cost AS stock_cost, agreed_cost, eligible AS customer_eligible,
       (refund::BIGINT * 0.01)::DECIMAL(25, 2) AS rebate,
       (net_value_netwr + (if(eligible, coalesce(refund, 0), 0) - outlay)::BIGINT * 0.01)
           ::DECIMAL(25, 2) AS margin
FROM in_cents
