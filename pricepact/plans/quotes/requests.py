"""Validate quote requests and parse their uploads into customer and material numbers."""

from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    forall,
    length,
    lit,
    lpad,
    regexp_extract_all,
    split,
    struct,
    when,
)

from pricepact.columns import CUSTOMER, MATERIAL, PROJECT
from pricepact.functions.codes import is_non_empty, zero_pad
from pricepact.operators.joins import fan_out_join, semi_join
from pricepact.plans.nightly.hierarchy import find_path_ends
from pricepact.rules import CUSTOMER_WIDTH, MATERIAL_WIDTH
from pricepact.sources.csv_files import read_upload
from pricepact.sources.filesystem import Location

OK = "ok"
BY_CUSTOMERS = "customers"
BY_HIERARCHIES = "hierarchies"
BY_ATTRIBUTES = "attributes"

# Maximum number of keys from a single request to push down as an IN filter for file skipping.
MAX_LITERALS = 2_000

# Maps each customer selection attribute to its eligibility column.
ATTRIBUTES = {
    "vertical_market": "vertical_mkt_desc",
    "customer_market": "customer_market_description",
    "customer_submarket": "customer_submarket_description",
    "cot": "cot_desc",
    "district": "district_name_bztxt",
    "zone": "zone_zzone",
    "sales_office": "sales_office_vkbur",
}


class Submission(NamedTuple):
    """A request submitted through the web form. The two file fields are upload paths."""

    customer_option: str
    customer_attributes: str
    eligibility_options: str
    report_options: str
    customer_file: str
    material_file: str
    project_id: str


@dataclass(frozen=True)
class Requests:
    """A batch of requests.

    `headers` has one row per request with its options, `mode` and `status`. The line DataFrames hold
    accepted requests' uploads as (project_id, line); `customer_lines` also has `mode`.
    For a single submission, `lone` holds its header row, with the selected attributes in `chosen`.
    """

    headers: DataFrame
    customer_lines: DataFrame
    material_lines: DataFrame
    lone: Row | None = None

    @classmethod
    def from_table(cls, df: DataFrame) -> "Requests":
        """Build a batch from a table that stores uploads as arrays of lines."""
        validated = validate(df)
        accepted = validated.filter(col("status") == OK)
        return cls(
            validated.drop("customer_file", "material_file"),
            accepted.select(PROJECT, "mode", explode("customer_file").alias("line")),
            accepted.select(PROJECT, explode("material_file").alias("line")),
        )

    @classmethod
    def from_submission(cls, spark: SparkSession, submission: Submission) -> "Requests":
        """Build a single-request batch from CSV uploads, treating nonexistent files as not provided."""
        form_values = submission._asdict()
        for upload_field in ("customer_file", "material_file"):
            if not (
                form_values[upload_field]
                and Location(spark, form_values[upload_field]).exists()
            ):
                form_values[upload_field] = None
        fields = (
            lit(value).cast("string").alias(name) for name, value in form_values.items()
        )
        headers = validate(spark.range(0, 1, 1, 1).select(*fields))
        selected_values = struct(
            *(parse_selected_values(key).alias(key) for key in ATTRIBUTES)
        )
        header = headers.withColumn("chosen", selected_values).first()

        def read_lines(upload_field: str) -> DataFrame:
            if header["status"] != OK or header[upload_field] is None:
                return spark.createDataFrame(
                    [], f"{PROJECT} string, mode string, line string"
                )
            return read_upload(spark, header[upload_field]).select(
                lit(header[PROJECT]).alias(PROJECT),
                lit(header["mode"]).alias("mode"),
                "line",
            )

        return cls(
            headers,
            read_lines("customer_file"),
            read_lines("material_file").drop("mode"),
            header,
        )

    def only(self, projects: DataFrame) -> "Requests":
        """Return the requests whose `project_id` is in `projects`."""
        fields = ("headers", "customer_lines", "material_lines")
        filtered = {
            field: getattr(self, field).join(projects, PROJECT, "left_semi")
            for field in fields
        }
        return replace(self, **filtered)

    @cached_property
    def modes(self) -> set[str]:
        """The customer selection modes used by accepted requests."""
        if self.lone:
            return {self.lone["mode"]} if self.lone["status"] == OK else set()
        return set(self.accepted().agg(collect_set("mode")).first()[0])

    def skip_others(self, df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
        """Push a single submission's join keys down to the scan of `df`, if within `MAX_LITERALS`."""
        if not self.lone:
            return df
        key_rows = keys_df.select(key).limit(MAX_LITERALS + 1).collect()
        if len(key_rows) > MAX_LITERALS:
            return df
        return df.filter(col(key).isin(sorted({row[key] for row in key_rows})))

    def accepted(self) -> DataFrame:
        return self.headers.filter(col("status") == OK)

    def rejected(self) -> DataFrame:
        return self.headers.filter(col("status") != OK)

    def materials(self) -> DataFrame:
        """Return (project_id, material_matnr) for each non-empty uploaded line, keeping duplicates."""
        lines = self.material_lines.filter(is_non_empty("line"))
        return lines.select(PROJECT, zero_pad("line", MATERIAL_WIDTH).alias(MATERIAL))

    def narrow(self, df: DataFrame) -> DataFrame:
        """Filter `df` to the materials listed in any request."""
        materials = self.materials()
        return semi_join(
            self.skip_others(df, materials, MATERIAL), materials, [MATERIAL]
        )

    def numbers(self, mode: str) -> DataFrame:
        """Return (project_id, customer_kunnr) for each non-empty line of requests using `mode`."""
        lines = self.customer_lines.filter(is_non_empty("line") & (col("mode") == mode))
        return lines.select(PROJECT, zero_pad("line", CUSTOMER_WIDTH).alias(CUSTOMER))

    def customers(self, edges: DataFrame) -> DataFrame:
        """Return (project_id, customer_kunnr) for uploaded customers and hierarchy path endpoints.

        Each uploaded node is traversed once per batch. If there are none, `edges` is not read.
        """
        uploaded_customers = self.numbers(BY_CUSTOMERS)
        if BY_HIERARCHIES not in self.modes:
            return uploaded_customers
        nodes = self.numbers(BY_HIERARCHIES).toDF(PROJECT, "node")
        path_ends = find_path_ends(nodes.select("node").distinct(), edges)
        return uploaded_customers.union(
            fan_out_join(path_ends, nodes, ["node"]).select(PROJECT, CUSTOMER)
        )


def validate(requests: DataFrame) -> DataFrame:
    """Add each request's `mode` and `status` ('ok' or its first validation error)."""
    option = col("customer_option")
    upload_mode = when(option == "1", BY_CUSTOMERS).when(option == "2", BY_HIERARCHIES)
    mode = upload_mode.otherwise(BY_ATTRIBUTES)
    is_attribute_mode = col("mode") == BY_ATTRIBUTES
    attribute_pairs = split("customer_attributes", r"\|")
    key_pattern = f"^(?:{'|'.join(ATTRIBUTES)}):"
    has_valid_attributes = forall(attribute_pairs, lambda pair: pair.rlike(key_pattern))
    status = (
        when(
            _is_false_or_null(_is_four_bit_mask("eligibility_options")),
            "bad_eligibility_options",
        )
        .when(
            _is_false_or_null(_is_four_bit_mask("report_options")), "bad_report_options"
        )
        .when(col("material_file").isNull(), "no_material_file")
        .when(~is_attribute_mode & col("customer_file").isNull(), "no_customer_file")
        .when(
            is_attribute_mode & _is_false_or_null(has_valid_attributes),
            "bad_attributes",
        )
        .otherwise(OK)
    )
    return requests.withColumn("mode", mode).withColumn("status", status)


def parse_selected_values(key: str) -> Column:
    """Extract the distinct values for `key` from a request's `key:value|key:value` selection."""
    pattern = rf"(?:^|\|){key}:([^|]*)"
    return array_distinct(regexp_extract_all("customer_attributes", lit(pattern)))


def summarize_uploads(
    lines: DataFrame, accounts: DataFrame, materials: DataFrame
) -> DataFrame:
    """Count lines, distinct numbers, known numbers and truncated lines per (project_id, list_kind)."""
    width = when(col("list_kind") == "customer", CUSTOMER_WIDTH).otherwise(
        MATERIAL_WIDTH
    )
    number_counts = (
        lines.filter(is_non_empty("line"))
        .groupBy(PROJECT, "list_kind", lpad("line", width, lit("0")).alias("number"))
        .agg(count("*").alias("lines"), count_if(length("line") > width).alias("cut"))
    )
    known_numbers = accounts.selectExpr(
        "'customer' AS list_kind", f"{CUSTOMER} AS number"
    ).union(materials.selectExpr("'material'", MATERIAL).distinct())
    return (
        number_counts.join(
            known_numbers.withColumn("known", lit(True)),
            ["list_kind", "number"],
            "left",
        )
        .groupBy(PROJECT, "list_kind")
        .agg(
            F.sum("lines").alias("line_count"),
            count("*").alias("number_count"),
            count("known").alias("known_count"),
            F.sum("cut").alias("cut_count"),
        )
    )


def _is_four_bit_mask(column: str) -> Column:
    return col(column).rlike(r"^[01]{4}\z")


def _is_false_or_null(condition: Column) -> Column:
    return ~coalesce(condition, lit(False))
