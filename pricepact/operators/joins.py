"""Skew-aware joins for data in which one key holds a large share of the rows.

Adaptive query execution (AQE) splits join partitions with many *input* bytes, and the jobs rely on
it for ordinary joins. These joins handle skew that AQE cannot detect or split. All of them return
exactly the same rows as a plain join; sampling and thresholds only affect how work is distributed.
"""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    collect_list,
    count,
    expr,
    inline_outer,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from pricepact.sources.scans import (
    MAX_TASKS,
    fits_broadcast,
    is_small_scan,
    repartition_across_cores,
)
from pricepact.sources.scratch import stored, materialize_concurrently

ROWS_PER_TASK = 500_000
OFFERS_PER_ITEM = 250

_UNLIMITED_PARTITIONS = 2**31 - 1
_BLOOM_FILTER_WORDS = 2**20

# Expected number of sampled rows for a key at the skew threshold; determines the sampling rate.
_SAMPLED_ROWS_AT_LIMIT = 50

_SKETCH_WORDS = ("_sketch_1", "_sketch_2")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda rows, next_df: rows.unionByName(next_df, allowMissingColumns=True), dfs
    )


def join_aggregate(
    rows: DataFrame, aggregated: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate on its grouping keys, allowing AQE to split hot keys.

    The aggregate is already partitioned by its keys, so Spark would not reshuffle it, but AQE only
    splits joins of two fresh shuffles. The `coalesce` merges no partitions; it only discards the
    known output partitioning to force that shuffle.
    """
    return rows.join(aggregated.coalesce(_UNLIMITED_PARTITIONS), list(keys), how)


def semi_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys occur in `other`, which may contain duplicate keys."""
    return join_aggregate(rows, other.select(*keys).distinct(), keys, "left_semi")


def bloom_prefilter(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop most rows with no match in the materialized table `other`, without shuffling `rows`.

    The broadcast Bloom filter holds at most 8 MB of bits and drops little beyond about 50 million
    keys. Matching rows and rows with any null key are always kept. False positives are possible,
    so an exact join must follow.
    """
    if is_small_scan(other):
        return rows
    word_index = pmod(
        F.hash(*(col(key).cast("string") for key in keys)), lit(_BLOOM_FILTER_WORDS)
    )
    bitmask = reduce(
        lambda a, b: a.bitwiseOR(b), (_sketch_bit(seed, keys) for seed in _SKETCH_WORDS)
    )
    bloom_filter = stored(
        other.groupBy(word_index.alias("_word")).agg(bit_or(bitmask).alias("_bits"))
    )
    return (
        rows.join(broadcast(bloom_filter), word_index == col("_word"), "left")
        .filter((col("_bits").bitwiseAND(bitmask) == bitmask) | _has_null(keys))
        .drop("_word", "_bits")
    )


def anti_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys are null or do not occur in `other`."""
    return join_aggregate(rows, other.select(*keys).distinct(), keys, "left_anti")


def with_sketch(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Inner join rows to a 128-bit Bloom filter of each key's `value_cols` in `other`."""
    sketch_aggs = (
        bit_or(_sketch_bit(word, value_cols)).alias(word) for word in _SKETCH_WORDS
    )
    return join_aggregate(rows, other.groupBy(*keys).agg(*sketch_aggs), keys)


def filter_by_sketch(rows: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Drop rows whose `value_cols` fail the Bloom filter from `with_sketch`, ahead of a shuffle.

    There are no false negatives, but false positives are possible, so an exact join must follow.
    """
    for word in _SKETCH_WORDS:
        rows = rows.filter(col(word).bitwiseAND(_sketch_bit(word, value_cols)) != 0)
    return rows.drop(*_SKETCH_WORDS)


def has_hot_key(
    rows: DataFrame, keys: Sequence[str], rows_per_task: int = ROWS_PER_TASK
) -> bool:
    """Estimate whether any key exceeds `rows_per_task`, skipping the scan for small tables."""
    return not is_small_scan(rows) and _has_hot_key(rows, keys, rows_per_task)


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    hot_keys: bool = True,
) -> DataFrame:
    """Add the named per-group aggregates to each row. Grouping keys must be non-null.

    A window needs only one pass but processes each group in a single task, so it is used only when
    the caller has ruled out skew and sets `hot_keys` to False.
    """
    if not hot_keys:
        # Zero-padded numbers are slow to sort, so put their hash first.
        window = Window.partitionBy(xxhash64(*keys), *keys)
        return rows.withColumns(
            {name: agg.over(window) for name, agg in aggregates.items()}
        )
    rows = stored(rows)
    aggregated = rows.groupBy(*keys).agg(
        *(agg.alias(name) for name, agg in aggregates.items())
    )
    return join_aggregate(rows, aggregated, keys)


def optional_join(
    rows: DataFrame,
    partners: DataFrame,
    keys: Sequence[str],
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Left join `rows` to `partners`, handling skew on the right side.

    Spark cannot split that side, so a hot key makes this find matched and unmatched rows separately.
    """
    partners = stored(partners)
    if not has_hot_key(partners, keys, rows_per_task):
        return rows.join(partners, list(keys), "left")
    rows = stored(rows)
    matched = fan_out_join(rows, partners, keys, rows_per_task)
    return union_all([matched, anti_join(rows, partners, keys)])


def sorted_left_join(
    rows: DataFrame, partners: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join and sort by the join keys in a single shuffle.

    All rows for a key go to one task, so the caller must check that neither side has a hot key.
    """
    payload = struct(*(column for column in partners.columns if column not in keys))
    right = partners.dropna(subset=list(keys)).select(*keys, payload.alias("_partner"))
    # Null keys never match, so salt them to spread their rows across tasks.
    null_salt = when(_has_null(keys), F.hash(*rows.columns))
    partition_cols = (*keys, "_apart")
    return (
        union_all([rows.withColumn("_apart", null_salt), right])
        .repartitionByRange(*partition_cols)
        .withColumn(
            "_partners",
            collect_list("_partner").over(Window.partitionBy(*partition_cols)),
        )
        .filter("_partner IS NULL")
        .sortWithinPartitions(*partition_cols)
        .select(*rows.columns, inline_outer("_partners"))
    )


def sort_by_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort rows by the keys across all partitions."""
    # The row hash lets a hot key span several files. It is excluded from the sort, which would
    # recompute it for every comparison of two rows with the same key.
    return rows.repartitionByRange(*keys, F.hash(*rows.columns)).sortWithinPartitions(
        *keys
    )


def fan_out_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    rows_per_task: int = ROWS_PER_TASK,
    with_keys: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Perform a many-to-many inner join, where `right` is the smaller side.

    The cost depends on output size, which input bytes don't reveal. If `right` passes the
    broadcast size check, it is broadcast to an evenly repartitioned `left`. Otherwise each key
    with too many output rows for one task is split into a grid of salted cells. If a left row has
    several join keys, `with_keys` explodes it to one row per key; this is deferred until `left`
    has been repartitioned or materialized.
    """
    keys = list(keys)
    right = stored(right)
    if fits_broadcast(right):
        return with_keys(repartition_across_cores(left)).join(broadcast(right), keys)
    left = with_keys(stored(left))
    salt_grids = stored(_build_salt_grids(left, right, keys, rows_per_task))
    if num_cells := salt_grids.agg(F.sum("_cells")).first()[0]:
        return _salted_join(left, right, keys, salt_grids, min(num_cells, MAX_TASKS))
    return _shuffled_join(left, right, keys)


def triangle_join(
    requests: DataFrame,
    offers: DataFrame,
    buyer_sellers: DataFrame,
    keys: tuple[str, str, str],
    offers_per_item: int = OFFERS_PER_ITEM,
) -> DataFrame:
    """Join requests (buyer, item), offers (item, seller) and buyer_sellers on all three keys.

    `keys` names the buyer, item and seller columns. When items have few offers, joining on item
    first is linear, and a Bloom filter of each buyer's sellers drops most non-matching pairs before
    the next shuffle. Otherwise either fixed join order can be quadratic: every buyer may request an
    item that all sellers offer, or be linked to a seller of every item. Each offer is then joined
    first to the smaller of its item's requests and its seller's buyers, and then to the other.
    """
    buyer, item, seller = keys
    offers, buyer_sellers = materialize_concurrently(offers, buyer_sellers)
    if not _has_hot_key(offers, [item], offers_per_item):
        candidates = offers.join(
            with_sketch(requests, buyer_sellers, [buyer], [seller]), item
        )
        return filter_by_sketch(candidates, [seller]).join(
            buyer_sellers, [buyer, seller]
        )

    requests = stored(requests)
    item_counts = requests.groupBy(item).agg(count("*").alias("_wants"))
    seller_counts = buyer_sellers.groupBy(seller).agg(count("*").alias("_holds"))
    with_counts = stored(
        join_aggregate(
            join_aggregate(offers, item_counts, [item]), seller_counts, [seller]
        )
    )
    by_item = fan_out_join(with_counts.filter("_wants <= _holds"), requests, [item])
    by_seller = fan_out_join(
        with_counts.filter("_wants > _holds"), buyer_sellers, [seller]
    )
    matches = [
        by_item.join(buyer_sellers, [buyer, seller]),
        by_seller.join(requests, [buyer, item]),
    ]
    return union_all(matches).drop("_wants", "_holds")


def _sketch_bit(seed: str, value_cols: Sequence[str]) -> Column:
    """Hash values to a single-bit mask, casting to string so numeric type width has no effect."""
    string_casts = ", ".join(f"string({column})" for column in value_cols)
    return expr(f"shiftleft(1L, int(pmod(xxhash64('{seed}', {string_casts}), 64)))")


def _shuffled_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Force a sort-merge join, as Spark would broadcast small files even with too many rows."""
    return left.join(right.hint("merge"), keys)


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    salt_grids: DataFrame,
    num_tasks: int,
) -> DataFrame:
    """Join with salting applied to hot keys only. All three inputs must be materialized.

    A key's grid cells go to consecutive tasks, since hashing would assign several to the same task.
    """
    task_id = pmod(F.hash(*keys) + col("_cell"), lit(num_tasks)).cast("int")

    def salt_rows(rows: DataFrame, split_axis: str, replicate_axis: str) -> DataFrame:
        # Salting by position also spreads duplicate rows; a retried scan gives the same positions.
        return (
            rows.withColumn("_position", monotonically_increasing_id())
            .join(salt_grids, keys)
            .withColumn(split_axis, expr(f"pmod(xxhash64(_position), {split_axis}s)"))
            .withColumn(
                replicate_axis, expr(f"explode(sequence(0L, {replicate_axis}s - 1))")
            )
            .select(*rows.columns, expr("_row * _columns + _column AS _cell"))
            .withColumn("_task", task_id)
            .repartitionById(num_tasks, "_task")
        )

    salted_left = salt_rows(left, "_row", "_column")
    salted_right = salt_rows(right, "_column", "_row")
    salted = _shuffled_join(salted_left, salted_right, [*keys, "_cell", "_task"]).drop(
        "_cell", "_task"
    )
    cold_left, cold_right = (
        rows.join(salt_grids, keys, "left_anti") for rows in (left, right)
    )
    return _shuffled_join(cold_left, cold_right, keys).unionByName(salted)


def _has_null(keys: Sequence[str]) -> Column:
    return expr(" OR ".join(f"{key} IS NULL" for key in keys))


def _sampling_step(threshold: int) -> int:
    """Return N such that a 1-in-N sample detects keys with about `threshold` rows or more."""
    return max(1, threshold // _SAMPLED_ROWS_AT_LIMIT)


def _sample_keys(rows: DataFrame, keys: Sequence[str], step: int) -> DataFrame:
    return rows.select(*keys).dropna().sample(1 / step, seed=0)


def _has_hot_key(rows: DataFrame, keys: Sequence[str], threshold: int) -> bool:
    step = _sampling_step(threshold)
    counts = _sample_keys(rows, keys, step).groupBy(*keys).count()
    return not counts.filter(f"count * {step} > {threshold}").isEmpty()


def _build_salt_grids(
    left: DataFrame, right: DataFrame, keys: Sequence[str], rows_per_task: int
) -> DataFrame:
    """Return salt grid dimensions per hot key, proportional to each side's estimated row count."""
    step = _sampling_step(math.isqrt(rows_per_task))
    samples = union_all(
        _sample_keys(rows, keys, step).withColumn(side, lit(step))
        for rows, side in ((left, "_left"), (right, "_right"))
    )
    num_cells_sql = (
        f"least(ceil(double(_left) * _right / {rows_per_task}), {MAX_TASKS})"
    )
    return (
        samples.groupBy(*keys)
        .agg(F.sum("_left").alias("_left"), F.sum("_right").alias("_right"))
        .fillna(step, ["_left", "_right"])
        .withColumn("_cells", expr(num_cells_sql))
        .filter("_cells > 1")
        .withColumn("_rows", expr("least(ceil(sqrt(_left / _right * _cells)), _cells)"))
        .withColumn("_columns", expr("ceil(_cells / _rows)"))
        .selectExpr(*keys, "_rows", "_columns", "_rows * _columns AS _cells")
    )
