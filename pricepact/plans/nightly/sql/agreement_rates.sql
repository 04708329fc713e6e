SELECT * FROM condition_rates
WHERE condition_type_kschl IN ('Z008', 'Z009', 'Z011', 'Z013')
  AND rate_kbetr <> 0 AND calculation_type_krech IS NOT NULL
