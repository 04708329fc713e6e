"""Operations on validity periods with inclusive start and end dates.

Every window here runs over one row per key and day, so its size is bounded by the number of
calendar days, regardless of how many records a key has.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    exists,
    explode,
    expr,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    substring,
    when,
)

from pricepact.columns import VALID_FROM, VALID_TO
from pricepact.operators.joins import join_aggregate, fan_out_join


def clip_periods(periods: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Clip each period to its overlap with [`start_col`, `end_col`], which replace null bounds."""
    clipped = periods.withColumns(
        {
            VALID_FROM: greatest(VALID_FROM, start_col),
            VALID_TO: least(VALID_TO, end_col),
        }
    )
    return clipped.filter(col(VALID_FROM) <= col(VALID_TO)).drop(start_col, end_col)


def merge_periods(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping periods per key, dropping those with reversed or null bounds."""
    window = Window.partitionBy(*keys).orderBy(VALID_FROM)
    prev_max_end = F.max(VALID_TO).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_new_period = coalesce(col(VALID_FROM) > prev_max_end, lit(True))
    return (
        periods.filter(col(VALID_FROM) <= col(VALID_TO))
        .groupBy(*keys, VALID_FROM)
        .agg(F.max(VALID_TO).alias(VALID_TO))
        .withColumn("_opening", when(starts_new_period, col(VALID_FROM)))
        .withColumn(VALID_FROM, F.max("_opening").over(window))
        .groupBy(*keys, VALID_FROM)
        .agg(F.max(VALID_TO).alias(VALID_TO))
    )


def with_validity_flag(
    df: DataFrame, periods: DataFrame, keys: Sequence[str], date_col: str, flag_col: str
) -> DataFrame:
    """Add `flag_col`, indicating whether the row's date falls in any period for its keys.

    Merged periods are collected into one array per key, which avoids join fan-out and bounds the
    comparisons per row by the number of calendar days.
    """
    periods_by_key = (
        merge_periods(periods, keys)
        .groupBy(*keys)
        .agg(collect_list(struct(VALID_FROM, VALID_TO)).alias("_periods"))
    )
    is_valid = exists(
        "_periods", lambda p: col(date_col).between(p[VALID_FROM], p[VALID_TO])
    )
    return (
        join_aggregate(df, periods_by_key, keys, "left")
        .withColumn(flag_col, coalesce(is_valid, lit(False)))
        .drop("_periods")
    )


def point_in_time_join(
    requests: DataFrame, periods: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Return each row of `periods` once per distinct requested date that it covers for its keys.

    Dates are batched into yearly arrays to avoid a Cartesian product of a key's dates and periods.
    """
    dates_by_year = (
        requests.select(*keys, date_col)
        .dropna()
        .groupBy(*keys, substring(date_col, 1, 4).alias("_year"))
        .agg(sort_array(collect_set(date_col)).alias("_days"))
    )
    dates_in_period = F.filter(
        "_days", lambda day: day.between(col(VALID_FROM), col(VALID_TO))
    )
    return (
        fan_out_join(periods, dates_by_year, keys)
        .filter(f"{VALID_FROM} <= element_at(_days, -1) AND {VALID_TO} >= _days[0]")
        .select(*periods.columns, explode(dates_in_period).alias(date_col))
    )


def count_active_records(
    periods: DataFrame, keys: Sequence[str], record_col: str
) -> DataFrame:
    """Count the distinct active records per key on each `day` where the count can change.

    `periods` provides `first` and `last` as day numbers. A record with several overlapping periods
    is counted once.
    """
    record_window = Window.partitionBy(*keys, record_col).orderBy("day")
    boundary_events = periods.selectExpr(
        *keys,
        record_col,
        "inline(array((first AS day, 1 AS step), (last + 1 AS day, -1 AS step)))",
    )
    return (
        boundary_events.groupBy(*keys, record_col, "day")
        .agg(F.sum("step").alias("step"))
        .withColumn("_rows", F.sum("step").over(record_window))
        .groupBy(*keys, "day")
        .agg(F.sum(expr("int(_rows > 0) - int(_rows - step > 0)")).alias("step"))
        .withColumn(
            "records", F.sum("step").over(Window.partitionBy(*keys).orderBy("day"))
        )
        .drop("step")
    )
