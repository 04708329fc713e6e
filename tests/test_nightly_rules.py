"""Test the business rules of the nightly tables with small inputs and hard-coded expected results."""

from decimal import Decimal

from pricepact.plans.nightly import queries as nightly
from tests import rows as r
from tests.support import rows_of, write_extracts


def test_hierarchy_edge_validity_includes_start_and_end_dates(spark, tmp_path):
    links = [
        r.make_link("starts", "", **r.make_validity("20240614", "20240699")),
        r.make_link("ends", None, **r.make_validity("00000000", "20240614")),
        r.make_link("ended", "", **r.make_validity("20200101", "20240613")),
        r.make_link("open", "", **r.make_validity("20200101", None)),
        r.make_link("abroad", "", sales_organization_vkorg="2000"),
        r.make_link("lower case", "", custhierarchy_type_hityp="a"),
    ]
    edges = nightly.hierarchy_edges(
        spark, write_extracts(tmp_path, hierarchy_links=links)
    )
    assert rows_of(edges) == [("ends", None), ("starts", "")]


def test_hierarchy_paths_stop_at_level_five_or_missing_account(spark, tmp_path):
    chain = [
        r.make_link(child, parent) for parent, child in zip(["", *"12345"], "123456")
    ]
    broken_chain = [
        r.make_link("a", ""),
        r.make_link("ghost", "a"),
        r.make_link("b", "ghost"),
    ]
    cycle = [r.make_link("x", "y"), r.make_link("y", "x")]
    input_dir = write_extracts(
        tmp_path,
        hierarchy_links=chain + broken_chain + cycle,
        customer_accounts=[r.make_account(customer_id) for customer_id in "123456abxy"],
    )
    paths = nightly.pricing_hierarchy_build(spark, input_dir)
    assert rows_of(paths, "level_1_customer_kunnr", "customer_kunnr") == [
        ("1", "5"),
        ("a", "a"),
    ]


def test_zones_roll_up_one_level_except_top_level_zones(spark, tmp_path):
    parent_zones = {"P1": "Y1", "Y1": "Y2", "Y2": "Y3", "P2": "ZAGA", "ZAGA": "HQ"}
    input_dir = write_extracts(
        tmp_path,
        code_texts=[
            r.text("location", code, zone_zzone=zone)
            for code, zone in parent_zones.items()
        ],
        customer_accounts=[
            r.make_account(plant, plant) for plant in ("P1", "P2", "P3")
        ],
    )
    zones = dict(
        rows_of(
            nightly.customer_master(spark, input_dir), "customer_kunnr", "zone_zzone"
        )
    )
    assert zones == {"P1": "Y2", "P2": "ZAGA", "P3": None}


def test_customer_eligibility_resolves_all_four_types(spark, tmp_path):
    input_dir = write_extracts(
        tmp_path,
        customer_accounts=[
            r.make_account("root"),
            r.make_account("node"),
            r.make_account("leaf", customer_classific_kukla="20"),
        ],
        hierarchy_links=[
            r.make_link("root", ""),
            r.make_link("node", "root"),
            r.make_link("leaf", "node"),
        ],
        agreement_scopes=[
            r.make_header("twice", customer="leaf", node="node"),
            r.make_header("on the root", node="root"),
            r.make_header("one address", customer="leaf", shipto_party_kunwe="7"),
            r.make_header("district", trade="20"),
            r.make_scope(
                "district", "A518", sales_district_bzirk="D1", sales_office_vkbur="O1"
            ),
            r.make_header("office", trade="20"),
            r.make_scope(
                "office", "A518", sales_district_bzirk="", sales_office_vkbur="O1"
            ),
            r.make_header("null district", trade="20"),
            r.make_scope("null district", "A518", sales_office_vkbur="O1"),
        ],
    )
    eligibility = nightly.customer_eligibility_build(spark, input_dir)
    columns = (
        "customer_kunnr",
        "sales_deal_knumaag",
        "customer_eligibility_type",
        "hierarchy_lvl",
    )
    assert rows_of(eligibility, *columns) == [
        ("leaf", "district", "COT/District", None),
        ("leaf", "office", "COT/Sales Office", None),
        ("leaf", "twice", "Customer", None),
        ("leaf", "twice", "Hierarchy", "2"),
    ]


def test_product_groups_ignore_middle_of_code_and_vendor_lines_require_supplier_match(
    spark, tmp_path
):
    vendor_line = {"vendor_hierarchy_1_zzvendh1": "L1"}
    groups = {"main_group_prodh1": "AAAAA", "group_prodh2": "BB"}
    input_dir = write_extracts(
        tmp_path,
        materials=[
            r.material(
                "long",
                product_hierarchy_prdha="AAAAABBxxxCCyy",
                manufacturer_mfrnr="S1",
            ),
            r.material(
                "short",
                product_hierarchy_prdha="AAAAABB",
                manufacturer_mfrnr="S1",
                **vendor_line
            ),
            r.material("rival", manufacturer_mfrnr="S2", **vendor_line),
        ],
        agreement_conditions=[
            r.make_condition("1", "A", None, "A525", **groups, subgroup_prodh3="CC"),
            r.make_condition("2", "A", None, "A525", **groups, subgroup_prodh3=""),
            r.make_condition(
                "3", "A", None, "A526", **groups, condition_type_kschl="Z012"
            ),
            r.make_condition("4", "A", None, "A530", **vendor_line),
            r.make_condition(
                "5", "A", None, "A530", **vendor_line, shipment_category_zzshiptype="s"
            ),
        ],
        agreement_scopes=[
            r.make_scope(
                "A", "A515", manufacturer_mfrnr="S1", **r.make_validity(None, None)
            )
        ],
    )
    matches = nightly.condition_material_matches(spark, input_dir)
    actual = rows_of(matches, "condition_record_no_knumh", "material_matnr")
    assert actual == [("1", "long"), ("2", "short"), ("4", "short")]


def test_percentage_discounts_use_list_price_as_of_pricing_date(spark, tmp_path):
    fixed_pricing_date = {"conditn_pricing_date_kdatu": "20190101"}
    input_dir = write_extracts(
        tmp_path,
        materials=[r.material("listed"), r.material("archived")],
        agreement_conditions=[
            r.make_condition("flat", "flat", "listed"),
            r.make_condition("off", "floating", "listed"),
            r.make_condition("off", "frozen", "listed", **fixed_pricing_date),
            r.make_condition("off", "floating without a list price", "archived"),
        ],
        price_records=[
            r.make_price_record(
                "now", "listed", **r.make_validity("20240101", "99991231")
            ),
            r.make_price_record(
                "now", "listed", **r.make_validity("20240601", "20240630")
            ),
            r.make_price_record("then", "listed", "A944"),
            r.make_price_record("then", "listed", "A942"),
            r.make_price_record("then", "archived", "A944"),
        ],
        condition_rates=[
            r.make_rate("flat", "7.50", unit=10),
            r.make_percentage_rate("off", "250"),
            r.make_rate("now", "200", unit=100, kind="ZLIS"),
            r.make_rate("then", "120", unit=100, kind="ZLIS"),
        ],
    )
    eligibility = nightly.material_eligibility_build(spark, input_dir)
    assert rows_of(
        eligibility, "sales_deal_knumaag", "source", "net_rate", "pricing_unit_kpein"
    ) == [
        ("flat", "A586", Decimal("7.5"), 10),
        ("floating", "A586-A729", 150, 100),
        ("frozen", "A586-A944", 90, 100),
    ]


def test_current_price_record_is_repeated_per_archived_record(spark, tmp_path):
    sources = {"new": "A729", "old": "A944", "older": "A944"}
    input_dir = write_extracts(
        tmp_path,
        materials=[r.material("M")],
        agreement_conditions=[
            r.make_condition("off", "A", "M", conditn_pricing_date_kdatu="20240614")
        ],
        price_records=[
            r.make_price_record(record, "M", source)
            for record, source in sources.items()
        ],
        condition_rates=[r.make_percentage_rate("off", "100")],
    )
    resolved_prices = nightly.list_price_resolution(spark, input_dir)
    assert rows_of(resolved_prices, "condition_record_no_knumh") == [("new",), ("new",)]


def test_stock_costs_use_most_frequent_unit_with_largest_as_tiebreaker(spark, tmp_path):
    plants = {"P1": "PD", "P2": "", "P3": "PD", "P4": "ND"}
    input_dir = write_extracts(
        tmp_path,
        materials=[r.material("M", plants)],
        stock_valuations=[
            r.make_valuation("M", "P1", "2", 1),
            r.make_valuation("M", "P2", "300", 100),
            r.make_valuation("M", "P3", "5", 0),
            r.make_valuation("M", "P3", "0", 1),
            r.make_valuation("M", "P4", "9", 1),
        ],
    )
    costs = rows_of(
        nightly.stock_cost_build(spark, input_dir),
        "plant_werks",
        "standard_price_stprs",
    )
    assert dict(costs) == {"P1": 200, "P2": 300, "P3": None}


def test_material_descriptions_handle_missing_list_price_rate_and_material_number(
    spark, tmp_path
):
    listed = r.material("listed", texts=[("Z", "Fuse"), ("E", "F-1")])
    unlisted = r.material("unlisted", texts=[("Z", "Lamp")])
    input_dir = write_extracts(
        tmp_path,
        materials=[
            listed,
            listed,
            unlisted,
            unlisted,
            r.material("unrated"),
            r.material(None),
        ],
        price_records=[
            r.make_price_record("1", "listed"),
            r.make_price_record("2", "listed"),
            r.make_price_record("3", "unrated"),
        ],
        condition_rates=[r.make_rate("1", "10"), r.make_rate("2", "20")],
        invoice_lines=[
            r.make_delivery(
                1, "D", material_matnr="listed", material_group_2_mvgr2="T10"
            ),
            r.make_delivery(
                2, "D", material_matnr="listed", material_group_2_mvgr2="T50"
            )
            | {"created_on_erdat": "20111231"},
        ],
    )
    descriptions = nightly.material_descriptions_build(spark, input_dir)
    assert rows_of(
        descriptions, "material_matnr", "material_desc", "l_cost", "top_item"
    ) == [
        ("NOF/LOT", None, None, None),
        ("unlisted", None, None, None),
        ("unlisted", None, None, None),
        ("listed", "Fuse", 15, "T10"),
    ]
