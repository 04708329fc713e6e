WITH member AS (
    SELECT *, count(*) OVER (PARTITION BY sales_deal_knumaag) AS size
    FROM (SELECT DISTINCT sales_deal_knumaag, material_matnr FROM material_eligibility
          WHERE material_matnr IS NOT NULL)
    QUALIFY size >= 5
)
SELECT a.sales_deal_knumaag AS first_agreement, b.sales_deal_knumaag AS second_agreement,
       a.size AS first_size, b.size AS second_size,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM member a JOIN member b USING (material_matnr)
WHERE a.sales_deal_knumaag < b.sales_deal_knumaag
GROUP BY 1, 2, 3, 4 HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
