SELECT customer_kunnr, material_matnr, line_count, quantity, sales_deal_knumaag, piece_cost
FROM (SELECT customer_kunnr, material_matnr, count(*) AS line_count,
             sum(billed_quantity_fkimg)::BIGINT AS quantity
      FROM current_invoice_lines
      WHERE billed_quantity_fkimg > 0 AND coalesce(sales_deal_knumaag, '') = '' GROUP BY ALL)
JOIN piece_costs USING (material_matnr)
SEMI JOIN customer_eligibility USING (customer_kunnr, sales_deal_knumaag)
QUALIFY row_number() OVER (
    PARTITION BY customer_kunnr, material_matnr ORDER BY exact_cost, sales_deal_knumaag) = 1
