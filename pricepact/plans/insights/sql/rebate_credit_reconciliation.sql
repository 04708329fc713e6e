WITH booked AS (
    SELECT sales_deal_knumaag, month, sum(claimed) AS claim_value, sum(credited) AS credited_value,
           if(month = '', 0, greatest(sum(claimed) - sum(credited), 0)) AS shortfall
    FROM (
        SELECT sales_deal_knumaag, left(created_on_erdat, 6) AS month, rebate AS claimed,
               0 AS credited
        FROM invoice_line_costing WHERE customer_eligible AND rebate IS NOT NULL
        UNION ALL
        SELECT sales_deal_knumaag, coalesce(claim_month, ''), 0, amount_wrbtr
        FROM (SELECT DISTINCT * FROM supplier_credit_notes)
        WHERE sales_deal_knumaag <> '' AND amount_wrbtr IS NOT NULL
    )
    GROUP BY sales_deal_knumaag, month
), spread AS (
    SELECT *, greatest(sum(if(month = '', credited_value, 0)) OVER whole, 0) AS lump,
           sum(shortfall) OVER whole AS short_in_all,
           sum(shortfall) OVER (whole ORDER BY month) AS short_so_far
    FROM booked WINDOW whole AS (PARTITION BY sales_deal_knumaag)
)
SELECT sales_deal_knumaag, month, claim_value::DECIMAL(25, 2) AS claim_value,
       credited_value::DECIMAL(25, 2) AS credited_value,
       if(month = '', -least(lump, short_in_all),
          least(lump, short_so_far) - least(lump, short_so_far - shortfall))::DECIMAL(25, 2)
           AS applied_value,
       (claim_value - credited_value - applied_value)::DECIMAL(25, 2) AS open_value
FROM spread
