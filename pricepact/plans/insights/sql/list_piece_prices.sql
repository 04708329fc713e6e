SELECT p.*, rate_kbetr::DOUBLE / pricing_unit_kpein AS piece_price
FROM price_records p JOIN condition_rates r USING (condition_record_no_knumh)
WHERE r.condition_type_kschl = 'ZLIS' AND rate_kbetr > 0 AND pricing_unit_kpein > 0
