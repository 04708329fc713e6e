SELECT billing_document_vbeln, item_posnr, delivery_id, created_on_erdat, customer_kunnr,
       plant_werks, material_matnr, material_group_2_mvgr2, sales_deal_knumaag,
       billed_quantity_fkimg, net_value_netwr
FROM invoice_lines
QUALIFY row_number() OVER (
    PARTITION BY billing_document_vbeln, item_posnr ORDER BY delivery_id DESC) = 1
