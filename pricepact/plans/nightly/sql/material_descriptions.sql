WITH extended AS (
    SELECT a.*, n.rate_kbetr AS natl_net_cost, t.rate_kbetr AS t3_cost
    FROM material_attributes a
    LEFT JOIN material_costs n ON n.cost_kind = 'net' AND n.material_matnr = a.material_matnr
                              AND n.vendor_lifnr = a.supplier_num
    LEFT JOIN material_costs t ON t.cost_kind = 't3' AND t.material_matnr = a.material_matnr
), listed AS (
    SELECT * FROM material_costs WHERE cost_kind = 'list'
)
SELECT * REPLACE (coalesce(material_matnr, 'NOF/LOT') AS material_matnr)
FROM (
    SELECT DISTINCT e.*, l.pricing_unit_kpein AS slab_uom, sd_cost, l_cost, a_cost, b_cost
    FROM extended e JOIN list_cost_pivot USING (material_matnr) JOIN listed l USING (material_matnr)
    WHERE l.rate_kbetr IS NOT NULL
    UNION ALL
    SELECT e.*, l.pricing_unit_kpein, NULL, NULL, NULL, NULL
    FROM extended e LEFT JOIN listed l USING (material_matnr)
    WHERE l.price_list_pltypd IS NULL
)
