"""Test that sketches stay within error bounds and models beat a baseline on held-out data."""

import shutil

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from pricepact.columns import (
    CUSTOMER,
    DOCUMENT,
    INVOICE_DATE,
    ITEM,
    MATERIAL,
    MATERIAL_GROUP,
    NET_VALUE,
    PLANT,
)
from pricepact.plans.insights import queries as insights
from pricepact.plans.insights.sales import find_frequent_materials
from pricepact.plans.models import queries as models
from pricepact.plans.models.prices import estimate_agreed_costs, is_held_out
from pricepact.plans.nightly.tables import open_tables
from pricepact.statements import prepend_ctes, build_statement
from tests.support import get_arrow_schema, assert_same_rows, rows_of, run_sql


def select(sql: str, folder: str) -> pd.DataFrame:
    return run_sql(prepend_ctes(sql), folder).to_pandas()


def median_abs_log_error(predicted, actual) -> float:
    return np.median(np.abs(np.log(predicted / actual)))


def copy_with_replaced_column(source: str, target, table: str, replacement: str) -> str:
    """Copy the extracts, replacing one column of `table` with a SQL expression."""
    shutil.copytree(source, target)
    rows = run_sql(f"SELECT * REPLACE ({replacement}) FROM {table}", source)
    pq.write_table(rows.cast(get_arrow_schema(table)), target / f"{table}.parquet")
    return str(target)


def test_approx_customer_reach_is_close_to_exact_count(spark, rough_sample, published):
    actual = rows_of(
        insights.approx_customer_reach(spark, rough_sample, published_dir=published)
    )
    expected = rows_of(run_sql(build_statement("exact_customer_reach"), rough_sample))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [row[2] for row in actual] == pytest.approx(
        [row[2] for row in expected], rel=0.05
    )


def test_finds_frequent_materials_when_cardinality_exceeds_sketch_capacity(spark):
    num_rows = 400_000
    material_expr = f"""CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 600 IN (1, 2, 4) THEN 'just enough'
        WHEN id % 600 IN (5, 7) THEN 'too rare' ELSE string(id) END AS {MATERIAL}"""
    lines_df = spark.range(num_rows).selectExpr(f"'P1' AS {PLANT}", material_expr)
    actual = dict(rows_of(find_frequent_materials(lines_df), MATERIAL, "row_estimate"))
    assert actual == pytest.approx(
        {"hot": num_rows / 3, "just enough": num_rows / 200}, abs=num_rows / 1000
    )


def test_frequent_materials_per_plant_are_within_error_bounds(spark, rough_sample):
    actual = rows_of(insights.approx_frequent_materials(spark, rough_sample))
    estimates = {row[:3]: row[3] for row in actual}
    for plant, material, total, count in rows_of(
        run_sql(build_statement("plant_material_rows"), rough_sample)
    ):
        estimate = estimates.pop((plant, material, total), None)
        if estimate is None:
            assert count < 0.005 * total
        else:
            assert count >= 0.004 * total and abs(estimate - count) <= 0.001 * total
    assert actual and not estimates


def test_agreed_cost_model_beats_flat_discount_without_leakage(
    spark, rough_sample, published
):
    predictions = models.learned_agreed_cost(
        spark, rough_sample, published_dir=published
    ).toArrow()
    costs = predictions.to_pandas()
    assert np.isfinite(costs.estimated_cost).all() and (costs.estimated_cost > 0).all()
    labeled = costs.dropna()
    train = labeled[~labeled.held_out]
    holdout = labeled[labeled.held_out]
    baseline = holdout.list_cost * (train.agreed_cost / train.list_cost).median()
    error = median_abs_log_error(holdout.estimated_cost, holdout.agreed_cost)
    assert error <= 0.8 * median_abs_log_error(baseline, holdout.agreed_cost)
    expected = run_sql(build_statement("list_and_agreed_costs"), rough_sample)
    assert_same_rows(predictions.drop_columns("estimated_cost"), expected)

    tables = open_tables(spark, rough_sample, published_dir=published)
    train_offers_df = tables.read("material_eligibility").where(~is_held_out())
    rerun_df = estimate_agreed_costs(
        tables.material_costs(), train_offers_df, tables.extracts["materials"]
    )
    assert_same_rows(
        rerun_df.drop("agreed_cost"), predictions.drop_columns("agreed_cost")
    )


def test_selling_price_model_beats_median_price_without_leakage(
    spark, rough_sample, tmp_path
):
    predictions = models.learned_selling_price(spark, rough_sample).toArrow()
    lines = select(
        """SELECT *, net_value_netwr::DOUBLE / billed_quantity_fkimg AS price
        FROM current_invoice_lines JOIN real_days ON text = created_on_erdat
        WHERE net_value_netwr > 0 AND billed_quantity_fkimg > 0""",
        rough_sample,
    )
    train = lines[lines.created_on_erdat < "20240401"]
    holdout = lines.merge(predictions.to_pandas(), on=[DOCUMENT, ITEM])
    assert len(holdout) == predictions.num_rows == len(lines) - len(train)
    median_prices = holdout[MATERIAL].map(train.groupby(MATERIAL).price.median())
    baseline = median_prices.fillna(train.price.median())
    error = median_abs_log_error(holdout.predicted_price, holdout.price)
    assert error <= 0.8 * median_abs_log_error(baseline, holdout.price)

    doubled_expr = (
        f"{NET_VALUE} * if({INVOICE_DATE} >= '20240401', 2, 1) AS {NET_VALUE}"
    )
    modified_folder = copy_with_replaced_column(
        rough_sample, tmp_path / "other", "invoice_lines", doubled_expr
    )
    rerun_df = models.learned_selling_price(spark, modified_folder)
    assert_same_rows(
        rerun_df.drop("piece_price"), predictions.drop_columns("piece_price")
    )


def test_material_group_model_beats_majority_class_without_leakage(
    spark, rough_sample, tmp_path
):
    predictions = models.learned_material_group(spark, rough_sample).toArrow()
    labeled = predictions.to_pandas().dropna(subset="known_group")
    error_rate = (labeled.predicted_group != labeled.known_group).mean()
    assert (
        error_rate <= (labeled.known_group != labeled.known_group.mode()[0]).mean() / 2
    )

    masked_expr = (
        f"if({MATERIAL}[-1] IN ('0', '5'), 'X', {MATERIAL_GROUP}) AS {MATERIAL_GROUP}"
    )
    modified_folder = copy_with_replaced_column(
        rough_sample, tmp_path / "other", "materials", masked_expr
    )
    rerun_df = models.learned_material_group(spark, modified_folder)
    assert_same_rows(
        rerun_df.drop("known_group"), predictions.drop_columns("known_group")
    )


def test_assigns_customers_to_segment_with_nearest_centroid(spark, rough_sample):
    revenue = select(
        """SELECT customer_kunnr, grp, sum(net_value_netwr)::DOUBLE AS amount
        FROM current_invoice_lines JOIN (
            SELECT material_matnr, min(material_group_matkl) AS grp FROM materials
            WHERE material_group_matkl <> '' GROUP BY ALL) USING (material_matnr)
        WHERE customer_kunnr IS NOT NULL AND net_value_netwr > 0 GROUP BY ALL""",
        rough_sample,
    ).pivot_table("amount", CUSTOMER, "grp", fill_value=0)
    actual = models.customer_segments(spark, rough_sample).toPandas()
    actual = actual.set_index(CUSTOMER).sort_index()
    assert actual.net_value.astype(float).to_dict() == pytest.approx(
        revenue.sum(axis=1).to_dict()
    )

    profiles = revenue.div(revenue.sum(axis=1), axis=0)
    centroids = profiles.groupby(actual.segment).mean()
    assert list(centroids.index) == list(range(8))
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert actual.distance.to_numpy() == pytest.approx(
        distances[range(len(actual)), actual.segment]
    )
    assert (distances.argmin(axis=1) == actual.segment).mean() >= 0.98
    total_sum_of_squares = ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    assert (actual.distance**2).sum() <= 0.9 * total_sum_of_squares
