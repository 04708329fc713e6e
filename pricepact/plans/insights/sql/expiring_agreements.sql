WITH usable AS (
    SELECT sales_deal_knumaag, least(held_to, offered_to) AS last_day, customer_count,
           last_day <= strftime(strptime($run_day, '%Y%m%d') + INTERVAL 30 DAY, '%Y%m%d') AS ends
    FROM (SELECT sales_deal_knumaag, max(customer_valid_to) AS held_to,
                 count(DISTINCT customer_kunnr) AS customer_count
          FROM customer_eligibility GROUP BY ALL)
    JOIN (SELECT sales_deal_knumaag, max(valid_to_datbi) AS offered_to
          FROM material_eligibility GROUP BY ALL) USING (sales_deal_knumaag)
), lasting AS (
    SELECT DISTINCT material_matnr, true AS lasts
    FROM material_eligibility JOIN usable USING (sales_deal_knumaag) WHERE NOT ends
)
SELECT sales_deal_knumaag, last_day, customer_count,
       count(DISTINCT material_matnr) AS material_count,
       count(DISTINCT material_matnr) FILTER (lasts IS NULL) AS uncovered_count
FROM usable JOIN material_eligibility USING (sales_deal_knumaag)
LEFT JOIN lasting USING (material_matnr)
WHERE ends GROUP BY ALL
