WITH pair AS (
    SELECT sales_deal_knumaag, material_matnr, net_rate, pricing_unit_kpein
    FROM material_eligibility JOIN customer_eligibility USING (sales_deal_knumaag)
    WHERE material_matnr IS NOT NULL
), common AS (
    SELECT material_matnr, pricing_unit_kpein AS common_per_spa FROM pair
    GROUP BY material_matnr, pricing_unit_kpein
    QUALIFY row_number() OVER (
        PARTITION BY material_matnr ORDER BY count(*) DESC, pricing_unit_kpein DESC NULLS LAST) = 1
)
SELECT material_matnr, count(*) AS pair_count,
       count(DISTINCT sales_deal_knumaag) AS agreement_count,
       common_per_spa, min(rate) AS min_rate, avg(rate) AS avg_rate, max(rate) AS max_rate
FROM (SELECT *, net_rate::DOUBLE / nullif(pricing_unit_kpein, 0) * common_per_spa AS rate
      FROM pair JOIN common USING (material_matnr))
GROUP BY ALL
