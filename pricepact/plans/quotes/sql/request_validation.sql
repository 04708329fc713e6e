SELECT project_id,
       CASE customer_option WHEN '1' THEN 'customers' WHEN '2' THEN 'hierarchies'
            ELSE 'attributes' END AS mode,
       CASE WHEN NOT regexp_full_match(coalesce(eligibility_options, ''), '[01]{4}')
                THEN 'bad_eligibility_options'
            WHEN NOT regexp_full_match(coalesce(report_options, ''), '[01]{4}')
                THEN 'bad_report_options'
            WHEN material_file IS NULL THEN 'no_material_file'
            WHEN mode <> 'attributes' AND customer_file IS NULL THEN 'no_customer_file'
            WHEN mode = 'attributes' AND len([
                item FOR item IN string_split(coalesce(customer_attributes, ''), '|')
                IF NOT contains(item, ':') OR split_part(item, ':', 1) NOT IN (
                    'vertical_market', 'customer_market', 'customer_submarket', 'cot', 'district',
                    'zone', 'sales_office')]) > 0
                THEN 'bad_attributes'
            ELSE 'ok' END AS status
FROM quote_requests
