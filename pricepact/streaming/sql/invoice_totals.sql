SELECT billing_document_vbeln, count(*) AS line_count,
       count(*) FILTER (versions > 1) AS corrected_count,
       coalesce(sum(net_value_netwr), 0)::DECIMAL(25, 2) AS net_value,
       count(*) FILTER (sales_deal_knumaag <> '') AS agreement_lines
FROM current_invoice_lines
JOIN (SELECT billing_document_vbeln, item_posnr, count(DISTINCT delivery_id) AS versions
      FROM invoice_lines GROUP BY ALL) USING (billing_document_vbeln, item_posnr)
GROUP BY ALL
