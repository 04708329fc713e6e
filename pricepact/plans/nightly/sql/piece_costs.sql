-- The positive agreed costs per piece; `exact_cost` is a whole number that orders them exactly.
SELECT *, net_rate::DOUBLE / pricing_unit_kpein AS piece_cost,
       (net_rate * 10000000)::HUGEINT * 1000000000000000 // pricing_unit_kpein AS exact_cost
FROM material_eligibility
WHERE net_rate > 0 AND pricing_unit_kpein > 0
