SELECT customer_kunnr, count(DISTINCT sales_deal_knumaag) AS agreement_count,
       count(DISTINCT material_matnr) AS material_count
FROM customer_eligibility JOIN material_eligibility USING (sales_deal_knumaag)
WHERE material_matnr IS NOT NULL GROUP BY ALL
