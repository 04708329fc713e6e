"""Tests for skew handling, data skipping and linear (not quadratic) scaling with input size."""

import re
from contextlib import contextmanager
from itertools import pairwise
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from pricepact.columns import (
    AGREEMENT,
    CUSTOMER,
    MATERIAL,
    MATERIAL_GROUP,
    NET_VALUE,
    ELIGIBILITY_TYPE,
)
from pricepact.operators import cover
from pricepact.operators.baskets import find_top_cooccurrences
from pricepact.operators.graphs import ContractedGraph, roll_up_values
from pricepact.operators.joins import fan_out_join
from pricepact.plans.insights.competition import compute_win_share
from pricepact.plans.models.segments import segment_customers
from pricepact.plans.nightly import customers, pricing
from pricepact.plans.nightly.refresh import LOOKUP_KEYS
from pricepact.plans.nightly.tables import LiveTables, open_tables
from pricepact.plans.quotes import matching
from pricepact.plans.quotes.requests import ATTRIBUTES, Requests, Submission
from pricepact.sources.publishing import TableStore
from pricepact.sources.scans import fits_broadcast
from pricepact.sources.scratch import stored
from tests import rows as r
from tests.support import compute_greedy_set_cover, rows_of, settings, write_extracts


@pytest.fixture
def rows_moved(spark, tmp_path):
    """Return a context manager yielding a list; the shuffled and written row total is added on exit."""
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    base_conf = context.getConf().set("spark.eventLog.rolling.enabled", "false")
    log_conf = base_conf.set("spark.eventLog.compress", "false")

    @contextmanager
    def count_records_written():
        log_name, records_written = uuid4().hex, []
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            log_name,
            jvm.scala.Option.empty(),
            jvm.java.net.URI(tmp_path.as_uri()),
            log_conf,
        )
        listener.start()
        context.addSparkListener(listener)
        # AQE would coalesce small inputs into fewer tasks, increasing map-side aggregation.
        with settings(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ):
            yield records_written
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
        counts = re.findall(
            r'Records Written":(\d+)', (tmp_path / log_name).read_text()
        )
        records_written.append(sum(map(int, counts)))

    return count_records_written


def hot_node(spark, folder):
    leaves = [f"c{i}" for i in range(5_000)]
    parents = {"root": "", "hot": "root"} | dict.fromkeys(leaves, "hot")
    extracts_dir = write_extracts(
        folder,
        customer_accounts=[r.make_account(customer_id) for customer_id in parents],
        hierarchy_links=[r.make_link(*edge) for edge in parents.items()],
        agreement_scopes=[r.make_header(f"a{i}", node="hot") for i in range(700)],
    )
    open_tables(spark, extracts_dir).customer_eligibility()


def hot_office(spark, folder):
    attribute_filter = "|".join(f"{key}:x" for key in ATTRIBUTES)
    selection = {"customer_option": "3", "customer_attributes": attribute_filter}
    requests = [r.make_request(f"p{i}", None, [], **selection) for i in range(700)]
    extracts = open_tables(
        spark, write_extracts(folder, quote_requests=requests)
    ).extracts
    df = spark.range(5_000).withColumns(dict.fromkeys(ATTRIBUTES.values(), lit("x")))
    matching.select_customers_by_attributes(
        Requests.from_table(extracts["quote_requests"]), df
    )


def hot_material(spark, folder):
    pricing_dates = (
        {"conditn_pricing_date_kdatu": str(20_000_000 + day)} for day in range(700)
    )
    extracts_dir = write_extracts(
        folder,
        materials=[r.material("M")],
        agreement_conditions=[
            r.make_condition("off", "A", "M", **fields) for fields in pricing_dates
        ],
        condition_rates=[r.make_percentage_rate("off", "100")],
        price_records=[r.make_price_record(f"p{i}", "M") for i in range(5_000)],
    )
    tables = open_tables(spark, extracts_dir)
    tables.list_price_records(tables.rated_conditions())


@pytest.mark.parametrize(
    ("module", "plan"),
    [(customers, hot_node), (matching, hot_office), (pricing, hot_material)],
)
def test_skewed_key_is_spread_across_partitions(
    spark, no_broadcasts, tmp_path, monkeypatch, module, plan
):
    joins = []

    def spy_join(*args, **kwargs):
        joins.append(fan_out_join(*args, **kwargs))
        return joins[-1]

    monkeypatch.setattr(module, "fan_out_join", spy_join)
    plan(spark, tmp_path)
    partition_sizes = [
        n for _, n in rows_of(joins[-1].groupBy(spark_partition_id()).count())
    ]
    assert (
        sum(partition_sizes) == 5_000 * 700
        and max(partition_sizes) < sum(partition_sizes) / 4
    )


def test_small_file_with_many_exploded_rows_is_not_broadcast(spark):
    arrays_df = stored(spark.range(20).selectExpr("array_repeat('7', 100000) AS lines"))
    assert fits_broadcast(arrays_df) and not fits_broadcast(
        arrays_df.selectExpr("explode(lines)")
    )


@pytest.mark.parametrize(
    ("option", "column"), [("1", CUSTOMER), ("3", "sales_office_vkbur")]
)
def test_single_request_pushes_down_filters(
    spark, published, tmp_path, capsys, option, column
):
    upload = tmp_path / "upload.csv"
    upload.write_text("1\n2\n")
    attribute_filter = "|".join(
        f"{key}:{value}" for key in ATTRIBUTES for value in "xy"
    )
    submission = Submission(
        option, attribute_filter, "1000", "1111", str(upload), str(upload), "P"
    )
    requests = Requests.from_submission(spark, submission)
    matching.select_holders(requests, LiveTables(TableStore(spark, published))).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    pushed_filters = "".join(
        line for line in plan.splitlines() if line.startswith("PushedFilters")
    )
    assert (
        f"EqualTo({ELIGIBILITY_TYPE},Customer)" in pushed_filters
        and f"In({column}," in pushed_filters
    )
    assert "stack(" not in plan
    assert requests.customers(edges=None).count() == (2 if option == "1" else 0)


@pytest.mark.parametrize("table", LOOKUP_KEYS)
def test_published_tables_are_sorted_by_lookup_key(published, table):
    files = sorted(Path(published).glob(f"{table}/data-0/*.parquet"))
    keys = (
        pq.read_table(files, columns=list(LOOKUP_KEYS[table])).drop_null().to_pylist()
    )
    assert keys and all(list(a.values()) <= list(b.values()) for a, b in pairwise(keys))


def test_cooccurrence_shuffle_scales_linearly_with_basket_size(spark, rows_moved):
    totals = []
    for num_items in (300, 1_200):
        lines = spark.range(20 * num_items).filter("hash(id) % 2 = 0")
        with rows_moved() as records_written:
            baskets = lines.selectExpr(
                "string(id % 20) AS basket", "string(id DIV 20) AS item"
            )
            assert find_top_cooccurrences(baskets, 5).count() == 5 * num_items
        totals += records_written
    assert totals[1] < 4.5 * totals[0]


def test_win_share_scales_linearly_with_national_agreements(spark, rows_moved):
    def make_agreements(size: int, key_column: str):
        """Assign every key to both national agreements and each group of ten to a regional one."""
        agreement_expr = (
            f"explode(array('north', 'south', string(id DIV 10))) AS {AGREEMENT}"
        )
        return spark.range(size).selectExpr(
            f"string(id) AS {key_column}", agreement_expr
        )

    totals = []
    for size in (500, 2_000):
        costs = make_agreements(size, MATERIAL).withColumn(
            "cost", F.hash(MATERIAL, AGREEMENT) % 5
        )
        with rows_moved() as records_written:
            assert (
                len(rows_of(compute_win_share(make_agreements(size, CUSTOMER), costs)))
                == size // 10 + 2
            )
        totals += records_written
    assert totals[1] < 4.5 * totals[0]


def test_long_chain_traversal_avoids_quadratic_shuffle(spark, rows_moved):
    edges = spark.range(1, 5_000).selectExpr("id AS node", "id - 1 AS parent")
    with rows_moved() as records_written:
        graph = ContractedGraph(edges, spark.range(1).toDF("node"))
        assert rows_of(graph.marked_ancestors()) == [
            (node, 0, node) for node in range(5_000)
        ]
        assert graph.nodes_in_cycles().isEmpty()
    assert 5_000 < records_written[0] < 5_000 * 60


def test_long_chain_rollup_avoids_quadratic_shuffle(spark, rows_moved):
    edges = spark.range(1, 2_000).selectExpr("id AS node", "id - 1 AS parent")
    with rows_moved() as records_written:
        sums = roll_up_values(
            edges, spark.range(2_000).selectExpr("id AS node", "1L AS members")
        )
        assert rows_of(sums) == [(node, 2_000 - node) for node in range(2_000)]
    assert 2_000 < records_written[0] < 2_000 * 100


def test_large_set_cover_of_chained_sets_avoids_one_pass_per_selection(
    spark, monkeypatch
):
    rows = [
        ("P", f"{chain}:{set_index:02}", f"{chain}:{member}")
        for chain in range(6)
        for set_index in range(30)
        for member in range(10 * set_index, 10 * set_index + 20)
    ]
    monkeypatch.setattr(cover, "_take_undisputed", None)
    members = spark.createDataFrame(rows, ["problem", "set", "member"])
    assert rows_of(
        cover.greedy_set_cover(members, rows_per_task=100)
    ) == compute_greedy_set_cover(rows)


@pytest.mark.parametrize("kinds", [1, 7])
def test_segmentation_separates_smallest_of_many_material_groups(spark, kinds):
    wholesale = spark.range(4_200).selectExpr("'wholesale'", "string(id)", "1000.00")
    niche = spark.range(700).selectExpr(
        "string(id)", f"'niche ' || id % {kinds}", "1.00"
    )
    lines = wholesale.union(niche).toDF(CUSTOMER, MATERIAL, NET_VALUE)
    result = segment_customers(
        lines, lines.select(MATERIAL, col(MATERIAL).alias(MATERIAL_GROUP))
    )
    segments, distances = zip(*rows_of(result, "segment", "distance"))
    assert len(set(segments)) == kinds + 1 and np.allclose(distances, 0, atol=1e-6)
