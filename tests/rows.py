"""Factories for synthetic extract rows that are valid and in effect by default."""

from datetime import UTC, datetime
from decimal import Decimal

ALWAYS_VALID = {"valid_from_datab": "20000101", "valid_to_datbi": "99991231"}
HOME_ORG = {"sales_organization_vkorg": "1000"}
NOON = datetime(2024, 6, 1, 12, tzinfo=UTC)


def make_validity(valid_from: str | None, valid_to: str | None) -> dict:
    return {"valid_from_datab": valid_from, "valid_to_datbi": valid_to}


def make_account(number: str, plant="P1", district="D1", office="O1", **more) -> dict:
    sales_area = HOME_ORG | {
        "delivering_plant_vwerk": plant,
        "sales_district_bzirk": district,
        "sales_office_vkbur": office,
    }
    return {"customer_kunnr": number, "sales_areas": [sales_area]} | more


def make_link(child: str, parent: str | None, **more) -> dict:
    edge = {"customer_kunnr": child, "higherlevel_customer_hkunnr": parent}
    return HOME_ORG | ALWAYS_VALID | {"custhierarchy_type_hityp": "A"} | edge | more


def make_scope(agreement: str, source: str, **more) -> dict:
    return (
        HOME_ORG
        | ALWAYS_VALID
        | {"sales_deal_knumaag": agreement, "source": source}
        | more
    )


def make_header(agreement: str, customer="", trade="", node="", **more) -> dict:
    customer_keys = {
        "customer_kunnr": customer,
        "customer_classific_zkukla": trade,
        "customer_hienr": node,
    }
    return make_scope(agreement, "A516", shipto_party_kunwe="", **customer_keys) | more


def material(number: str | None, plants: dict | None = None, texts=(), **more) -> dict:
    return more | {
        "material_matnr": number,
        "plants": [
            {"plant_werks": plant, "mrp_type_dismm": mrp_type}
            for plant, mrp_type in (plants or {}).items()
        ],
        "texts": [
            {"language_key_spras": language, "material_description_maktx": text}
            for language, text in texts
        ],
    }


def make_condition(
    record: str, agreement: str, number: str | None, source="A586", **more
) -> dict:
    return {
        **HOME_ORG,
        **ALWAYS_VALID,
        "condition_record_no_knumh": record,
        "source": source,
        "sales_deal_knumaag": agreement,
        "material_matnr": number,
        "condition_type_kschl": "Z008",
        "shipment_category_zzshiptype": "S",
        "price_list_pltypd": "L",
        "conditn_pricing_date_kdatu": "00000000",
        **more,
    }


def make_price_record(
    record: str, number: str, source="A729", price_list="L", **more
) -> dict:
    keys = {"material_matnr": number, "price_list_pltypd": price_list}
    return (
        ALWAYS_VALID
        | {"condition_record_no_knumh": record, "source": source}
        | keys
        | more
    )


def make_rate(
    record: str, amount: str, unit: int | None = 1, kind="Z008", calculation="C"
) -> dict:
    return {
        "condition_record_no_knumh": record,
        "condition_type_kschl": kind,
        "calculation_type_krech": calculation,
        "rate_kbetr": Decimal(amount),
        "pricing_unit_kpein": unit,
    }


def make_percentage_rate(record: str, per_mille: str) -> dict:
    return make_rate(record, per_mille, unit=0, calculation="A")


def make_valuation(number: str, plant: str, price: str, unit: int | None) -> dict:
    return {
        "material_matnr": number,
        "valuation_area_bwkey": plant,
        "standard_price_stprs": Decimal(price),
        "price_unit_peinh": unit,
    }


def make_delivery(number: int, document: str, item="10", value="1", **more) -> dict:
    return {
        "delivery_id": number,
        "billing_document_vbeln": document,
        "item_posnr": item,
        "created_on_erdat": "20240601",
        "billed_quantity_fkimg": 1,
        "net_value_netwr": Decimal(value),
        "loaded_at": NOON,
        **more,
    }


def make_request(
    project_id: str, customers: list | None, materials: list | None, **more
) -> dict:
    return {
        "project_id": project_id,
        "submitted_at": NOON,
        "customer_option": "1",
        "eligibility_options": "1111",
        "report_options": "1111",
        "customer_file": customers,
        "material_file": materials,
        **more,
    }


def text(kind: str, code: str, description: str | None = None, **more) -> dict:
    return {"kind": kind, "code": code, "description": description} | more


def make_cost_period_row(
    number: str, plant: str | None, price: str, unit: int | None = 1, **more
) -> dict:
    return make_valuation(number, plant, price, unit) | ALWAYS_VALID | more


def make_list_price_row(record: str, amount: str, unit: int | None = 1) -> dict:
    return make_rate(record, amount, unit, kind="ZLIS")


def make_sale_row(
    number: int,
    customer,
    material_id,
    agreement,
    invoice_date,
    quantity=1,
    value="1",
    **more,
) -> dict:
    """Build a delivery row as the only line of billing document `D<number>`."""
    details = {
        "customer_kunnr": customer,
        "material_matnr": material_id,
        "sales_deal_knumaag": agreement,
        "created_on_erdat": invoice_date,
        "billed_quantity_fkimg": quantity,
        "plant_werks": "P1",
    }
    return make_delivery(number, f"D{number}", value=value) | details | more


def make_credit_note_row(
    number: int, agreement: str | None, month: str | None, amount: str | None
) -> dict:
    return {
        "credit_note_id": number,
        "sales_deal_knumaag": agreement,
        "claim_month": month,
        "amount_wrbtr": amount and Decimal(amount),
    }
