WITH total AS (
    SELECT customer_classific_kukla, material_matnr,
           sum(net_value_netwr)::DECIMAL(25, 2) AS net_value,
           count(DISTINCT customer_kunnr) AS customer_count
    FROM current_invoice_lines JOIN customer_accounts USING (customer_kunnr)
    WHERE material_matnr IS NOT NULL AND net_value_netwr IS NOT NULL
      AND customer_classific_kukla <> ''
    GROUP BY ALL
)
SELECT customer_classific_kukla,
       row_number() OVER (PARTITION BY customer_classific_kukla
                          ORDER BY net_value DESC, material_matnr)::INTEGER AS position,
       material_matnr, net_value, customer_count,
       (SELECT count(DISTINCT sales_deal_knumaag) FROM material_eligibility e
        WHERE e.material_matnr = total.material_matnr) AS agreement_count
FROM total QUALIFY position <= 10
