WITH common AS (
    SELECT project_id, material_matnr, pricing_unit_kpein AS common_per_spa FROM request_matches
    GROUP BY project_id, material_matnr, pricing_unit_kpein
    QUALIFY row_number() OVER (PARTITION BY project_id, material_matnr
                               ORDER BY count(*) DESC, pricing_unit_kpein DESC NULLS LAST) = 1
), converted AS (
    SELECT *, net_rate::DOUBLE / nullif(pricing_unit_kpein, 0) * common_per_spa AS rate,
           (net_rate * 10000000)::HUGEINT * 1000000000000000 // nullif(pricing_unit_kpein, 0)
               * sign(common_per_spa) AS exact_rate
    FROM request_matches JOIN common USING (project_id, material_matnr)
)
SELECT project_id, material_matnr, count(DISTINCT sales_deal_knumaag) AS agreement_count,
       count(DISTINCT exact_rate) AS rate_count, min(rate) AS min_rate, avg(rate) AS avg_rate,
       max(rate) AS max_rate, common_per_spa
FROM converted GROUP BY ALL
