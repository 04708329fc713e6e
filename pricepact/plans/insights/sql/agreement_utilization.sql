SELECT coalesce(agreement_knuma, sales_deal_knumaag) AS sales_deal_knumaag,
       agreement_knuma IS NOT NULL AS has_header, count(delivery_id) AS line_count,
       count(DISTINCT customer_kunnr) AS customer_count,
       count(DISTINCT material_matnr) AS material_count,
       coalesce(sum(net_value_netwr), 0)::DECIMAL(25, 2) AS net_value, max(text) AS last_invoice_day
FROM agreements
FULL JOIN (SELECT * FROM current_invoice_lines WHERE sales_deal_knumaag <> '')
    ON agreement_knuma = sales_deal_knumaag
LEFT JOIN real_days ON text = created_on_erdat
GROUP BY 1, 2
