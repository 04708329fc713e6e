WITH choice AS (
    SELECT DISTINCT project_id, eligibility_options, item
    FROM (SELECT *, unnest(string_split(customer_attributes, '|')) AS item FROM accepted_requests)
    WHERE mode = 'attributes'
), selected AS (
    SELECT project_id, eligibility_options, e.*
    FROM accepted_requests JOIN request_customers USING (project_id)
    JOIN customer_eligibility e USING (customer_kunnr)
    UNION ALL
    SELECT c.project_id, c.eligibility_options, e.*
    FROM choice c JOIN customer_eligibility e ON c.item = 'sales_office:' || e.sales_office_vkbur
    JOIN accepted_requests r ON r.project_id = c.project_id
    WHERE list_has_all(string_split(r.customer_attributes, '|'), [
        coalesce('vertical_market:' || e.vertical_mkt_desc, '|'),
        coalesce('customer_market:' || e.customer_market_description, '|'),
        coalesce('customer_submarket:' || e.customer_submarket_description, '|'),
        coalesce('cot:' || e.cot_desc, '|'),
        coalesce('district:' || e.district_name_bztxt, '|'),
        coalesce('zone:' || e.zone_zzone, '|')])
)
SELECT * EXCLUDE (eligibility_options) FROM selected
WHERE eligibility_options[list_position(
    ['Customer', 'Hierarchy', 'COT/District', 'COT/Sales Office'], customer_eligibility_type)] = '1'
