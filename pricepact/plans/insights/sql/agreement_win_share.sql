SELECT sales_deal_knumaag, count(*) AS offer_count, count(*) FILTER (offers = 1) AS sole_count,
       count(*) FILTER (exact_cost = lowest) AS best_count
FROM (
    SELECT sales_deal_knumaag, exact_cost, count(*) OVER rivals AS offers,
           min(exact_cost) OVER rivals AS lowest
    FROM lowest_costs
    JOIN (SELECT DISTINCT customer_kunnr, sales_deal_knumaag FROM customer_eligibility)
        USING (sales_deal_knumaag)
    WINDOW rivals AS (PARTITION BY customer_kunnr, material_matnr)
)
GROUP BY ALL
