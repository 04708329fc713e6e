WITH reach AS (
    SELECT * FROM hierarchy_closure SEMI JOIN customer_master USING (customer_kunnr)
    UNION SELECT customer_kunnr, customer_kunnr, 0 FROM customer_master
), reached AS (
    SELECT r.customer_kunnr, sales_deal_knumaag, ancestor_kunnr AS hierarchy_num, distance
    FROM reach r JOIN agreement_headers ON customer_hienr = ancestor_kunnr AND customer_hienr <> ''
)
SELECT * FROM reached ANTI JOIN customer_eligibility USING (customer_kunnr, sales_deal_knumaag)
QUALIFY row_number() OVER (PARTITION BY customer_kunnr, sales_deal_knumaag
                           ORDER BY distance, reached.hierarchy_num) = 1
