"""DDL schemas for the ERP extracts and quote requests."""

SCHEMAS = {
    "customer_accounts": """
        customer_kunnr string, name_name1 string, account_group_ktokd string,
        group_key_konzs string, customer_classific_kukla string,
        vertical_mkt_attrib_zzbran6 string, customer_market_zzmarket string,
        customer_submarket_zzsubmarket string,
        sales_areas array<struct<
            sales_organization_vkorg: string, delivering_plant_vwerk: string,
            sales_district_bzirk: string, sales_office_vkbur: string>>""",
    "hierarchy_links": """
        customer_kunnr string, higherlevel_customer_hkunnr string, custhierarchy_type_hityp string,
        sales_organization_vkorg string, valid_from_datab string, valid_to_datbi string""",
    "agreements": """
        agreement_knuma string, description_botext string, external_description_abrex string""",
    "agreement_scopes": """
        sales_deal_knumaag string, source string, sales_organization_vkorg string,
        valid_from_datab string, valid_to_datbi string, customer_kunnr string,
        customer_classific_zkukla string, customer_hienr string, shipto_party_kunwe string,
        sales_district_bzirk string, sales_office_vkbur string, manufacturer_mfrnr string""",
    "agreement_conditions": """
        condition_record_no_knumh string, source string, sales_deal_knumaag string,
        condition_type_kschl string, sales_organization_vkorg string, valid_from_datab string,
        valid_to_datbi string, shipment_category_zzshiptype string, material_matnr string,
        mnitm_prcrefmatl_upmat string, main_group_prodh1 string, group_prodh2 string,
        subgroup_prodh3 string, vendor_hierarchy_1_zzvendh1 string,
        vendor_hierarchy_2_zzvendh2 string, vendor_hierarchy_3_zzvendh3 string,
        price_list_pltypd string, conditn_pricing_date_kdatu string""",
    "price_records": """
        condition_record_no_knumh string, source string, material_matnr string,
        price_list_pltypd string, vendor_lifnr string, condition_type_kschl string,
        valid_from_datab string, valid_to_datbi string""",
    "condition_rates": """
        condition_record_no_knumh string, condition_type_kschl string,
        calculation_type_krech string, rate_kbetr decimal(11,2), pricing_unit_kpein int""",
    "materials": """
        material_matnr string, manufacturer_mfrnr string, manufacturer_part_no_mfrpn string,
        material_group_matkl string, product_hierarchy_prdha string,
        vendor_hierarchy_1_zzvendh1 string, vendor_hierarchy_2_zzvendh2 string,
        vendor_hierarchy_3_zzvendh3 string, xplant_matl_status_mstae string, eanupc_ean11 string,
        material_type_mtart string,
        texts array<struct<language_key_spras: string, material_description_maktx: string>>,
        plants array<struct<plant_werks: string, mrp_type_dismm: string>>""",
    "stock_valuations": """
        material_matnr string, valuation_area_bwkey string, standard_price_stprs decimal(11,2),
        price_unit_peinh int""",
    "invoice_lines": """
        delivery_id bigint, billing_document_vbeln string, item_posnr string,
        created_on_erdat string, customer_kunnr string, plant_werks string, material_matnr string,
        material_group_2_mvgr2 string, sales_deal_knumaag string, billed_quantity_fkimg int,
        net_value_netwr decimal(15,2), loaded_at timestamp""",
    "quote_requests": """
        project_id string, submitted_at timestamp, customer_option string,
        customer_attributes string, eligibility_options string, report_options string,
        customer_file array<string>, material_file array<string>""",
    "code_texts": """
        kind string, code string, description string, zone_zzone string,
        type_of_industry_j1kftind string""",
    "stock_cost_history": """
        material_matnr string, valuation_area_bwkey string, valid_from_datab string,
        valid_to_datbi string, standard_price_stprs decimal(11,2), price_unit_peinh int""",
    "supplier_credit_notes": """
        credit_note_id bigint, vendor_lifnr string, sales_deal_knumaag string, claim_month string,
        posting_date_budat string, amount_wrbtr decimal(15,2)""",
}
