SELECT sales_deal_knumaag, left(created_on_erdat, 6) AS month,
       count(*) FILTER (customer_eligible) AS claim_count,
       sum(if(customer_eligible, rebate, 0))::DECIMAL(25, 2) AS claim_value,
       count(*) FILTER (NOT customer_eligible) AS ineligible_count,
       sum(if(customer_eligible, 0, rebate))::DECIMAL(25, 2) AS ineligible_value
FROM invoice_line_costing WHERE rebate IS NOT NULL GROUP BY ALL
