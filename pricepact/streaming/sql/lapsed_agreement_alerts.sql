WITH period AS (
    SELECT * FROM agreement_scopes
    WHERE source = 'A516' AND sales_organization_vkorg = '1000'
      AND valid_from_datab IS NOT NULL AND valid_to_datbi IS NOT NULL
)
SELECT delivery_id, billing_document_vbeln, item_posnr, sales_deal_knumaag, created_on_erdat,
       CASE WHEN count(source) = 0 THEN 'unknown'
            WHEN bool_and(created_on_erdat < valid_from_datab) THEN 'early'
            ELSE 'lapsed' END AS reason
FROM invoice_lines LEFT JOIN period USING (sales_deal_knumaag)
WHERE sales_deal_knumaag <> '' AND created_on_erdat IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
HAVING count(*) FILTER (created_on_erdat BETWEEN valid_from_datab AND valid_to_datbi) = 0
