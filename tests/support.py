"""Helpers for building small inputs and comparing results."""

import csv
import math
import os
import random
from collections import defaultdict
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricepact.sources.schemas import SCHEMAS

# Constraints guaranteed by the ERP: required columns and tables with a unique key.
_PROTECTED_COLUMNS = {
    "customer_accounts": ("customer_kunnr",),
    "hierarchy_links": ("customer_kunnr",),
    "agreements": ("agreement_knuma",),
    "agreement_scopes": ("sales_deal_knumaag", "source"),
    "agreement_conditions": ("condition_record_no_knumh", "source"),
    "price_records": ("condition_record_no_knumh", "source"),
    "condition_rates": ("condition_record_no_knumh",),
    "invoice_lines": (
        "billing_document_vbeln",
        "delivery_id",
        "item_posnr",
        "loaded_at",
    ),
    "quote_requests": ("project_id", "submitted_at"),
    "code_texts": ("kind",),
    "supplier_credit_notes": ("credit_note_id",),
}
_DUPLICATE_ROW_KEYS = {
    "invoice_lines": "delivery_id",
    "supplier_credit_notes": "credit_note_id",
}
_TABLES_WITHOUT_DUPLICATES = ("customer_accounts", "agreements", "quote_requests")


def get_sample_folder(scale: str) -> str:
    """Return the folder of sample extracts for a scale factor such as 'sf0.01'."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a query in DuckDB with the extracts in `folder` registered as views."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(folder) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        return pa.table(conn.sql(sql))


def rows_of(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    if columns:
        result = result.select(list(columns))
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows, comparing floats last so that floating-point error cannot change the order."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            (value is not None, value) for value in row if not isinstance(value, float)
        ]
        type_flags = [(value is not None, isinstance(value, float)) for value in row]
        return (
            type_flags,
            exact_values,
            [float(f"{value:.9g}") for value in row if isinstance(value, float)],
        )

    return sorted(rows, key=sort_key)


def assert_same_rows(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that columns match in order and rows match as multisets, comparing floats to nine digits."""
    table = actual if isinstance(actual, pa.Table) else actual.toArrow()
    assert table.column_names == expected.column_names
    actual_rows = rows_of(table)
    expected_rows = rows_of(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert row == expected_row or all(
            map(_values_match, row, expected_row)
        ), f"{row} should be {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _values_match(value, other) -> bool:
    if isinstance(value, float) and other is not None:
        return math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-12)
    return value == other


def get_arrow_schema(name: str) -> pa.Schema:
    """Return an extract's declared schema as an Arrow schema. Requires an active SparkSession."""
    return to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))


def write_extracts(folder: Path, **tables: list[dict]) -> str:
    """Write all extracts as Parquet. Omitted tables are empty and omitted columns are null."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        rows, schema = tables.pop(name, []), get_arrow_schema(name)
        assert all(row.keys() <= set(schema.names) for row in rows)
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    assert not tables
    return str(folder)


def write_dirty_extracts(source: str, target: Path) -> str:
    """Copy the extracts, injecting nulls, empty strings, duplicate keys and duplicate rows."""
    rng = random.Random(7)
    tables = {}
    for name in SCHEMAS:
        rows = pq.read_table(f"{source}/{name}.parquet").to_pylist()
        if name in _DUPLICATE_ROW_KEYS:
            rows = list({row[_DUPLICATE_ROW_KEYS[name]]: row for row in rows}.values())
        for row in rows:
            column = rng.choice(list(row))
            if column not in _PROTECTED_COLUMNS.get(name, ()) and rng.random() < 0.1:
                blank = "" if isinstance(row[column], str) else None
                row[column] = rng.choice([None, blank, rng.choice(rows)[column]])
        if name not in _TABLES_WITHOUT_DUPLICATES:
            rows += rng.sample(rows, len(rows) // 30)
        tables[name] = rows
    return write_extracts(target, **tables)


def compute_greedy_set_cover(rows: Iterable[tuple[str, str, str]]) -> list[tuple]:
    """Run sequential greedy set cover on (problem, set, member) rows; return (problem, pick, set, gain)."""
    problems = defaultdict(lambda: defaultdict(set))
    for problem, name, member in rows:
        problems[problem][name].add(member)
    picks = []
    for problem, sets in problems.items():
        pick = 0
        while any(sets.values()):
            pick, (_, best) = pick + 1, min(
                (-len(members), name) for name, members in sets.items()
            )
            picks.append((problem, pick, best, len(sets[best])))
            sets = {name: members - sets[best] for name, members in sets.items()}
    return sorted(picks)


def read_report_rows(root: Path, project_id: str, report: str) -> list[list[str]]:
    """Parse all CSV files in a report folder and return the sorted records."""
    folder = root / f"report={project_id}_{report}"
    assert folder.is_dir()
    records = []
    for path in folder.glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            records += csv.reader(file)
    return sorted(records)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)
