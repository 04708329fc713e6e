"""Column expressions for text and arrays. All run in roughly linear time in their input size.

Positions are zero-based, and spans are half-open intervals [start, end).
"""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_distinct,
    array_prepend,
    ceil,
    coalesce,
    col,
    explode,
    flatten,
    get,
    lit,
    log2,
    lower,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, making Spark evaluate `value` once instead of per array element."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def eval_once(value: Column) -> Column:
    """Prevent the optimizer from inlining `value` into downstream filters and lambdas."""
    return explode(F.array(value))


def empty_if_null(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def extract_words(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Return all matches of `pattern`, or an empty array for null text."""
    return regexp_extract_all(empty_if_null(text), lit(pattern), 0)


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only, using the much faster `lower` for pure ASCII text."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == F.length(text), lower(text)).otherwise(translated)


def index_range(count: Column, step: int = 1) -> Column:
    """Return the array equivalent of `range(0, count, step)`."""
    return when(count > 0, sequence(lit(0), count - 1, lit(step))).otherwise(F.array())


def slice_array(items: Column | str, start: Column, length: Column | int) -> Column:
    """Return the zero-based slice `items[start : start + length]`."""
    return F.slice(items, start + 1, length)


def covered_positions(starts: Column, length: int) -> Column:
    """Return the distinct positions covered by windows of `length` beginning at `starts`."""
    windows = transform(starts, lambda start: sequence(start, start + (length - 1)))
    return array_distinct(flatten(windows))


def struct_of(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def make_span(start: Column, end: Column) -> Column:
    return struct_of(start=start, end=end)


def positions_to_spans(positions: Column) -> Column:
    """Merge distinct positions into sorted, maximal contiguous spans."""

    def merge_consecutive(ordered: Column) -> Column:
        def find_boundaries(offset: int) -> Column:
            return F.filter(
                ordered,
                lambda pos, i: ~get(ordered, i + offset).eqNullSafe(pos + offset),
            )

        firsts = find_boundaries(-1)
        lasts = find_boundaries(1)
        return zip_with(firsts, lasts, lambda first, last: make_span(first, last + 1))

    return let(sort_array(positions), merge_consecutive)


def total_span_length(spans: Column | str) -> Column:
    """Return the sum of the span lengths."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span["end"] - span["start"]
    )


def exclude_spans(items: Column, spans: Column) -> Column:
    """Remove the items covered by `spans`, which must be sorted and disjoint."""

    def slice_gaps(array: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], size(array))
        return zip_with(
            starts, ends, lambda start, end: slice_array(array, start, end - start)
        )

    return flatten(let(items, slice_gaps))


def prefix_sums(values: Column) -> Column:
    """Compute inclusive prefix sums by adding shifted copies at doubling offsets."""

    def add_shifted(sums: Column, power: Column) -> Column:
        offset = F.pow(2, power).cast("int")
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - offset), lit(0)))

    def scan(array: Column) -> Column:
        n_passes = ceil(log2(size(array) + 1)).cast("int")
        return aggregate(index_range(n_passes), array, add_shifted)

    return let(values, scan)


def document_key() -> Column:
    """Build a key that sorts by `doc_id` and disambiguates null or duplicate ids by text hash."""
    return struct(col("doc_id"), xxhash64("text").alias("text_hash"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, fields: Column) -> DataFrame:
    """Add or replace a column for each struct field, evaluating the struct only once."""
    temp_col = unique_column_name(df, "fields")
    packed = df.withColumn(temp_col, eval_once(fields))
    field_names = packed.schema[temp_col].dataType.names
    return packed.withColumns(
        {field: col(temp_col)[field] for field in field_names}
    ).drop(temp_col)


def join_document_results(
    docs: DataFrame,
    results: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join `results` to `docs` and add or replace the columns from `build_columns`.

    `results` must have at most one row per `document`, which is a `document_key`. `build_columns`
    receives the matching row as a struct, or null for an unmatched document.
    """
    join_key = unique_column_name(docs, "document")
    result_col = unique_column_name(docs, "finding")
    packed = results.select(
        col("document").alias(join_key), struct("*").alias(result_col)
    )
    # Results grow with the corpus, so never broadcast them. A shuffle hash join avoids sorting text.
    joined = docs.withColumn(join_key, document_key()).join(
        packed.hint("shuffle_hash"), join_key, "left"
    )
    return joined.withColumns(build_columns(col(result_col))).drop(join_key, result_col)
