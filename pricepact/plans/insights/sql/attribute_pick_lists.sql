SELECT attribute, value, count(DISTINCT customer_kunnr) AS customer_count,
       count(DISTINCT sales_deal_knumaag) AS agreement_count
FROM customer_eligibility
UNPIVOT (value FOR attribute IN (
    vertical_mkt_desc AS vertical_market, customer_market_description AS customer_market,
    customer_submarket_description AS customer_submarket, cot_desc AS cot,
    district_name_bztxt AS district, zone_zzone AS zone, sales_office_vkbur AS sales_office))
GROUP BY ALL
