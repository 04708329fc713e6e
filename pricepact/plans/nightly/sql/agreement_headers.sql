SELECT sales_deal_knumaag, customer_kunnr, customer_classific_zkukla, customer_hienr,
       valid_from_datab AS customer_valid_from, valid_to_datbi AS customer_valid_to
FROM agreement_scopes
WHERE source = 'A516' AND sales_organization_vkorg = '1000' AND shipto_party_kunwe = ''
  AND $run_day BETWEEN valid_from_datab AND valid_to_datbi
