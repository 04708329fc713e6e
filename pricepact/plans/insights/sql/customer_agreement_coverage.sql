WITH held AS (
    SELECT customer_kunnr, sales_deal_knumaag, list(DISTINCT customer_eligibility_type) AS routes,
           sales_deal_knumaag IN (SELECT sales_deal_knumaag FROM material_eligibility) AS priced
    FROM customer_eligibility GROUP BY customer_kunnr, sales_deal_knumaag
)
SELECT customer_kunnr, count(sales_deal_knumaag) AS agreement_count,
       count(*) FILTER ('Customer' IN routes) AS direct_count,
       count(*) FILTER ('Hierarchy' IN routes) AS hierarchy_count,
       count(*) FILTER ('COT/District' IN routes) AS district_count,
       count(*) FILTER ('COT/Sales Office' IN routes) AS office_count,
       count(*) FILTER (len(routes) > 1) AS multi_route_count,
       count(*) FILTER (priced) AS priced_count
FROM (SELECT DISTINCT customer_kunnr FROM customer_master) LEFT JOIN held USING (customer_kunnr)
GROUP BY ALL
