SELECT project_id, customer_kunnr, material_matnr, min(delivery_id) AS first_delivery_id,
       count(DISTINCT delivery_id) AS delivery_count
FROM invoice_lines
JOIN request_customers USING (customer_kunnr)
JOIN request_materials USING (project_id, material_matnr)
JOIN quote_requests USING (project_id)
WHERE billed_quantity_fkimg > 0 AND submitted_at <= loaded_at
  AND epoch_us(loaded_at) < epoch_us(submitted_at) + 14 * 86400000000
  AND created_on_erdat >= strftime(make_timestamp(epoch_us(submitted_at)), '%Y%m%d')
GROUP BY ALL
