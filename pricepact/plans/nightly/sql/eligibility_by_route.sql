SELECT $run_day AS run_day, customer_eligibility_type, count(*) AS row_count,
       count(DISTINCT customer_kunnr) AS customer_count,
       count(DISTINCT sales_deal_knumaag) AS agreement_count
FROM customer_eligibility GROUP BY customer_eligibility_type
