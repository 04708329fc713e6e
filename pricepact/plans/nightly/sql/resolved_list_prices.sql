SELECT l.*, r.calculation_type_krech, r.pricing_unit_kpein, r.rate_kbetr AS price
FROM list_price_resolution l JOIN condition_rates r USING (condition_record_no_knumh)
WHERE r.condition_type_kschl = 'ZLIS' AND r.rate_kbetr <> 0
