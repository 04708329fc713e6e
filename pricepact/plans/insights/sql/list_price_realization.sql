WITH line AS (
    SELECT l.*, p.piece_price
    FROM current_invoice_lines l JOIN real_days ON text = created_on_erdat
    LEFT JOIN list_piece_prices p
        ON p.material_matnr = l.material_matnr AND source = 'A729' AND price_list_pltypd = 'L'
        AND created_on_erdat BETWEEN valid_from_datab AND valid_to_datbi
    WHERE billed_quantity_fkimg > 0 AND net_value_netwr IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY billing_document_vbeln, item_posnr
                               ORDER BY valid_from_datab DESC, piece_price) = 1
)
SELECT created_on_erdat[1:6] AS month, plant_werks, count(*) AS line_count,
       count(piece_price) AS priced_count,
       (sum(net_value_netwr) FILTER (piece_price IS NOT NULL))::DECIMAL(25, 2) AS net_value,
       sum(billed_quantity_fkimg * piece_price) AS list_value
FROM line GROUP BY ALL
