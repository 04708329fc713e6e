SELECT customer_kunnr, sales_deal_knumaag, customer_eligibility_type,
       coalesce(today.customer_valid_to, yesterday.customer_valid_to) AS customer_valid_to,
       CASE WHEN yesterday.customer_valid_to IS NULL THEN 'added'
            WHEN today.customer_valid_to IS NULL THEN 'ended'
            WHEN today.customer_valid_to <> yesterday.customer_valid_to THEN 'changed'
            ELSE 'kept' END AS status
FROM holdings@20240613 yesterday
FULL JOIN holdings@20240614 today
    USING (customer_kunnr, sales_deal_knumaag, customer_eligibility_type)
