"""Tests for the shuffle volume, write volume and memory usage of jobs on synthetic data."""

import random
import re
from contextlib import contextmanager
from decimal import Decimal
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from pricepact.columns import AGREEMENT, CUSTOMER, MATERIAL, PLANT, PROJECT
from pricepact.operators.baskets import find_top_cooccurrences
from pricepact.operators.joins import bloom_prefilter, sorted_left_join
from pricepact.plans.insights import competition
from pricepact.plans.insights.queries import invoice_line_costing
from pricepact.plans.insights.sales import find_agreement_opportunities
from pricepact.plans.insights.stock_costs import DatedStockCosts
from pricepact.plans.models.queries import learned_selling_price
from pricepact.plans.nightly.queries import material_eligibility_build
from pricepact.plans.nightly.tables import open_tables
from pricepact.sources.csv_files import write_reports
from pricepact.sources.scratch import stored
from pricepact.streaming.queries import stream_quote_requests
from tests import rows as r
from tests.support import read_report_rows, rows_of, write_extracts


class TaskMetrics:
    """Task metrics parsed from the Spark event log of a measured code block."""

    events = ""

    def figures(self, metric_name: str) -> list[int]:
        return [
            int(value) for value in re.findall(rf'{metric_name}":(\d+)', self.events)
        ]

    @property
    def rows(self) -> int:
        """Total number of rows shuffled or written."""
        return sum(self.figures("Records Written"))


@pytest.fixture
def measured(spark, tmp_path):
    """Return a context manager yielding a `TaskMetrics` that is populated on exit."""
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    base_conf = context.getConf().set("spark.eventLog.rolling.enabled", "false")
    log_conf = base_conf.set("spark.eventLog.compress", "false")

    @contextmanager
    def capture_metrics():
        log_name, metrics = uuid4().hex, TaskMetrics()
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            log_name,
            jvm.scala.Option.empty(),
            jvm.java.net.URI(tmp_path.as_uri()),
            log_conf,
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            yield metrics
        finally:
            context.listenerBus().waitUntilEmpty()
            context.removeSparkListener(listener)
            listener.stop()
        metrics.events = (tmp_path / log_name).read_text()

    return capture_metrics


def test_invoice_line_costing_avoids_fan_out_by_plant(spark, measured, tmp_path):
    days = [f"2024{month:02}{day:02}" for month in range(1, 6) for day in range(1, 21)]
    folder = write_extracts(
        tmp_path,
        invoice_lines=[
            r.make_sale_row(n, "C", f"M{n % 20}", "", days[n // 20])
            for n in range(2_000)
        ],
        stock_cost_history=[
            r.make_cost_period_row(f"M{n % 20}", f"P{n // 20}", str(1 + n // 20))
            for n in range(800)
        ],
    )
    with measured() as metrics:
        assert (
            rows_of(invoice_line_costing(spark, folder), "stock_cost")
            == [(2.0,)] * 2_000
        )
    assert metrics.rows < 6 * 2_000


@pytest.mark.parametrize("periods_per_list", [0, 10, 100])
def test_stock_costs_match_reference_for_long_and_short_histories(
    spark, tmp_path, periods_per_list
):
    rng, plants = random.Random(3), ["P1", "P2", None]
    periods = [
        (
            material,
            rng.choice(plants),
            rng.randrange(9),
            rng.choice([0, 1, 10, 12]),
            start,
            end,
        )
        for material in [*"AAAAAAB", None] * 8
        for start, end in [(str(rng.randrange(10, 30)), str(rng.randrange(18, 40)))]
    ]
    lookups = [
        (m, p, str(day))
        for m in [*"ABC", None]
        for p in plants
        for day in range(10, 42)
    ]

    def get_expected_cost(material, plant, day):
        candidates = [
            (
                plant is None or period_plant != plant,
                Decimal(amount) / unit,
                amount,
                unit,
            )
            for period_material, period_plant, amount, unit, start, end in periods
            if material
            and period_material == material
            and amount
            and unit
            and start <= day <= end
        ]
        return min(candidates)[2:] if candidates else (None, None)

    history = [
        r.make_cost_period_row(m, p, str(a), u, **r.make_validity(*days))
        for m, p, a, u, *days in periods
    ]
    extracts = open_tables(
        spark, write_extracts(tmp_path, stock_cost_history=history)
    ).extracts
    df = spark.createDataFrame(lookups, [MATERIAL, PLANT, "day"])
    costs = DatedStockCosts(extracts["stock_cost_history"], df, "day", periods_per_list)
    actual = rows_of(
        costs.add_to(df, "stock"), *df.columns, "stock.amount", "stock.unit"
    )
    assert len(actual) == len(lookups) and set(actual) == {
        (*row, *get_expected_cost(*row)) for row in lookups
    }


def test_win_share_shuffles_offers_once(spark, measured):
    eligibility = spark.range(200).selectExpr(
        f"id DIV 2 AS {CUSTOMER}", f"id AS {AGREEMENT}"
    )
    offer_exprs = (
        f"id % 200 AS {AGREEMENT}",
        f"id DIV 200 AS {MATERIAL}",
        "id % 2 AS cost",
    )
    costs = stored(spark.range(20_000).selectExpr(*offer_exprs))
    with measured() as metrics:
        shares = rows_of(competition.compute_win_share(eligibility, costs))
    assert shares == [
        (agreement, 100, 0, 0 if agreement % 2 else 100) for agreement in range(200)
    ]
    assert metrics.rows < 2.5 * 20_000


def test_win_share_is_unchanged_by_skew_handling(spark, monkeypatch):
    pairs = spark.range(1_800).selectExpr(
        f"id % 30 AS {AGREEMENT}", "id DIV 30 AS other", "id"
    )
    eligibility = pairs.filter(f"pmod(hash(id), 2 + {AGREEMENT} % 9) = 0").drop("id")
    costs = pairs.filter(f"pmod(hash(id, 1), 30) <= {AGREEMENT}").withColumn(
        "id", F.hash("id") % 4
    )
    inputs = (
        eligibility.toDF(AGREEMENT, CUSTOMER),
        costs.toDF(AGREEMENT, MATERIAL, "cost"),
    )
    expected = rows_of(competition.compute_win_share(*inputs))
    monkeypatch.setattr(competition, "has_hot_key", lambda *_: True)
    assert (
        len(expected) > 20
        and rows_of(competition.compute_win_share(*inputs)) == expected
    )


def test_report_rows_are_shuffled_once(spark, no_broadcasts, measured, tmp_path):
    df = stored(spark.range(20_000).selectExpr(f"string(id % 4) AS {PROJECT}", "id"))
    with measured() as metrics:
        write_reports(df, df.select(PROJECT).distinct(), str(tmp_path), "ids")
    assert len(read_report_rows(tmp_path, "3", "ids")) == 5_000
    assert metrics.rows < 2.5 * 20_000


def test_writes_reports_only_for_requested_projects(spark, tmp_path):
    df = spark.range(3).selectExpr(f"string(id) AS {PROJECT}", "id")
    counts = write_reports(
        df, df.filter("id = 1").select(PROJECT), str(tmp_path), "ids"
    )
    assert rows_of(counts) == [("1", 1)]
    assert [folder.name for folder in tmp_path.glob("report=*")] == ["report=1_ids"]


def test_writes_small_report_to_single_file(spark, tmp_path):
    df = spark.range(3).selectExpr(f"'P' AS {PROJECT}", "id")
    write_reports(df, df.select(PROJECT).distinct(), str(tmp_path), "ids")
    assert [file.suffix for file in (tmp_path / "report=P_ids").iterdir()] == [".csv"]


def test_material_descriptions_are_shuffled_or_written_at_most_once(
    spark, measured, tmp_path
):
    texts = [(language, str(i)) for language in "ZE" for i in range(100)]
    folder = write_extracts(
        tmp_path,
        materials=[r.material("M", texts=texts)] * 2,
        price_records=[r.make_price_record("list", "M")],
        condition_rates=[r.make_list_price_row("list", "2")],
    )
    with measured() as metrics:
        assert (
            len(rows_of(open_tables(spark, folder).material_descriptions())) == 10_000
        )
    assert metrics.rows < 1.1 * 10_000


def test_terms_are_priced_and_sorted_in_one_shuffle(
    spark, no_broadcasts, measured, tmp_path
):
    material_ids = [f"M{i}" for i in range(200)]
    group = {"main_group_prodh1": "TOOLS"}
    folder = write_extracts(
        tmp_path,
        materials=[
            r.material(material_id, product_hierarchy_prdha="TOOLS")
            for material_id in material_ids
        ],
        agreement_conditions=[
            r.make_condition(
                "off", f"A{n}", None, "A527", price_list_pltypd="LA"[n % 2], **group
            )
            for n in range(200)
        ],
        price_records=[
            r.make_price_record("list", material_id) for material_id in material_ids
        ],
        condition_rates=[
            r.make_percentage_rate("off", "100"),
            r.make_list_price_row("list", "10"),
        ],
    )
    with measured() as metrics:
        assert (
            rows_of(material_eligibility_build(spark, folder), "net_rate")
            == [(9,)] * 20_000
        )
    assert metrics.rows < 2.5 * 20_000


def test_prefiltered_sorted_left_join_matches_standard_join(spark, no_broadcasts):
    left_df = spark.range(900).selectExpr("nullif(id % 300, 7) AS key", "id % 2 AS a")
    right_df = spark.range(80).selectExpr(
        "int(nullif(id % 50, 3)) AS key", "nullif(id, 40) AS b"
    )
    joined_df = sorted_left_join(left_df, right_df, ["key"])
    assert rows_of(joined_df) == rows_of(left_df.join(right_df, "key", "left"))
    keys = [row.key for row in joined_df.collect() if row.key is not None]
    assert keys == sorted(keys)
    expected_df = left_df.filter("key IS NULL OR (key < 50 AND key <> 3)")
    assert rows_of(bloom_prefilter(left_df, stored(right_df), ["key"])) == rows_of(
        expected_df
    )


def test_selling_price_model_trains_in_few_passes(
    spark, no_broadcasts, measured, tmp_path
):
    train_rows = [
        r.make_sale_row(n, "C", "AB"[n % 2], "", "20240101", value="28"[n % 2])
        for n in range(3, 5_003)
    ]
    test_rows = [
        r.make_sale_row(n, "C", material, "", "20240501")
        for n, material in enumerate(["A", "N", None])
    ]
    materials = [
        r.material(material_id, material_group_matkl="G") for material_id in "ABN"
    ]
    folder = write_extracts(
        tmp_path, invoice_lines=train_rows + test_rows, materials=materials
    )
    with measured() as metrics:
        predicted = [row[-1] for row in rows_of(learned_selling_price(spark, folder))]
    assert predicted == pytest.approx([2, 4, 1])
    assert metrics.rows < 14 * 5_000


def test_ineligible_offers_are_not_shuffled(spark, no_broadcasts, measured):
    purchases = spark.range(4_000).selectExpr(
        f"id % 200 AS {CUSTOMER}", f"id DIV 200 AS {MATERIAL}"
    )
    eligibility = spark.range(200).selectExpr(
        f"id AS {CUSTOMER}", f"id % 50 AS {AGREEMENT}"
    )
    offer_exprs = (f"id % 50 AS {AGREEMENT}", f"id DIV 50 AS {MATERIAL}", "1 AS cost")
    with measured() as metrics:
        actual = rows_of(
            find_agreement_opportunities(
                purchases, eligibility, spark.range(1_000).selectExpr(*offer_exprs)
            )
        )
    assert actual == [
        (customer, material, customer % 50, 1.0)
        for customer in range(200)
        for material in range(20)
    ]
    assert metrics.rows < 8 * 4_000


def test_cooccurrence_counters_do_not_keep_basket_names_in_memory(spark, measured):
    lines = spark.range(20 * 1_200).filter("hash(id) % 2 = 0")
    baskets = lines.selectExpr(
        "rpad(id % 20, 200, '-') AS basket", "string(id DIV 20) AS item"
    )
    with measured() as metrics:
        assert len(rows_of(find_top_cooccurrences(baskets, 5))) == 5 * 1_200
    assert max(metrics.figures("Peak Execution Memory")) < 250 * 2**20


def test_stream_does_not_sort_internally_published_tables(spark, measured, tmp_path):
    customer_id = "1".zfill(10)
    material_id = "2".zfill(18)
    folder = write_extracts(
        tmp_path / "extracts",
        customer_accounts=[r.make_account(customer_id)],
        materials=[r.material(material_id)],
        agreement_scopes=[r.make_header("A", customer_id)],
        agreement_conditions=[r.make_condition("flat", "A", material_id)],
        condition_rates=[r.make_rate("flat", "3")],
        quote_requests=[r.make_request("P", ["1"], ["2"])],
    )
    with measured() as metrics:
        assert rows_of(stream_quote_requests(spark, folder)) == [
            ("P", "ok", 1, 1, 1, 1)
        ]
    sort_count = metrics.events.count("rangepartitioning")
    assert sort_count == 0
