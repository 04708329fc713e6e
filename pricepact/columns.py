"""Readable names for the ERP columns commonly used as join keys."""

AGREEMENT = "sales_deal_knumaag"
CUSTOMER = "customer_kunnr"
PARENT = "higherlevel_customer_hkunnr"
CLASS_OF_TRADE = "customer_classific_kukla"
DELIVERING_PLANT = "delivering_plant_vwerk"
MATERIAL = "material_matnr"
MATERIAL_GROUP = "material_group_matkl"
SUPPLIER = "manufacturer_mfrnr"
RECORD = "condition_record_no_knumh"
PRICE_LIST = "price_list_pltypd"
RATE = "rate_kbetr"
UNIT = "pricing_unit_kpein"
ORGANIZATION = "sales_organization_vkorg"
VALID_FROM = "valid_from_datab"
VALID_TO = "valid_to_datbi"
ELIGIBILITY_TYPE = "customer_eligibility_type"
PROJECT = "project_id"

DOCUMENT = "billing_document_vbeln"
ITEM = "item_posnr"
DELIVERY = "delivery_id"
INVOICE_DATE = "created_on_erdat"
PLANT = "plant_werks"
QUANTITY = "billed_quantity_fkimg"
NET_VALUE = "net_value_netwr"
