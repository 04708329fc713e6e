SELECT customer_kunnr, sales_deal_knumaag, customer_eligibility_type,
       max(customer_valid_to) AS customer_valid_to
FROM customer_eligibility GROUP BY ALL
