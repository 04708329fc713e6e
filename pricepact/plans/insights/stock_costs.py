"""Point-in-time lookup of a material's stock cost at a plant.

Each material's valuations are collected into an array sorted by ascending cost, which is filtered
per row after the join. This shuffles the rows once and avoids join fan-out. A history too large for
one array is split into one chunk per requested date, with one entry per plant.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    get,
    isnull,
    lit,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from pricepact.columns import MATERIAL, PLANT, VALID_FROM, VALID_TO
from pricepact.functions.prices import (
    is_valid_price,
    exact_price_per_piece,
    exact_price,
)
from pricepact.operators.joins import ROWS_PER_TASK, join_aggregate, has_hot_key
from pricepact.operators.periods import point_in_time_join
from pricepact.plans.nightly.stock import STOCK_PRICE, STOCK_UNIT, VALUATION_AREA
from pricepact.sources.scratch import stored

PERIODS_PER_CHUNK = 256

_CHUNK_KEY = [MATERIAL, "_list"]
_VALUATION_COLUMNS = (STOCK_PRICE, STOCK_UNIT, VALUATION_AREA, VALID_FROM, VALID_TO)
_ANY_DAY = ""


class DatedStockCosts:
    """Stock cost lookup for the materials and dates in `requests`, built from a cost history."""

    def __init__(
        self,
        history: DataFrame,
        requests: DataFrame,
        date_column: str,
        periods_per_chunk: int = PERIODS_PER_CHUNK,
    ):
        is_valid = is_valid_price(STOCK_PRICE, STOCK_UNIT) & (
            col(VALID_FROM) <= col(VALID_TO)
        )
        valuations = (
            history.filter(is_valid)
            .dropna(subset=[MATERIAL])
            .select(MATERIAL, *_VALUATION_COLUMNS)
        )
        period_counts = valuations.groupBy(xxhash64(MATERIAL).alias("_long")).count()
        oversized_keys = stored(
            period_counts.filter(col("count") > periods_per_chunk).drop("count")
        )
        self._long = (
            broadcast(oversized_keys)
            if oversized_keys.count() <= ROWS_PER_TASK
            else oversized_keys
        )
        self._day = date_column
        self._has_hot_list = has_hot_key(self._with_list(requests), _CHUNK_KEY)

        valuations = self._flag_long(valuations)
        requests = self._flag_long(requests)
        price = struct(
            exact_price_per_piece(STOCK_PRICE, STOCK_UNIT), STOCK_PRICE, STOCK_UNIT
        )
        daily_entries = stored(
            point_in_time_join(
                requests.filter("_long"),
                valuations.filter("_long"),
                [MATERIAL],
                date_column,
            )
            .groupBy(MATERIAL, col(date_column).alias("_list"), VALUATION_AREA)
            .agg(
                *(F.min(price)[name].alias(name) for name in (STOCK_PRICE, STOCK_UNIT))
            )
        ).withColumns(dict.fromkeys((VALID_FROM, VALID_TO), col("_list")))
        unsplit_entries = (
            valuations.filter("NOT _long")
            .drop("_long")
            .withColumn("_list", lit(_ANY_DAY))
        )
        self._entries = unsplit_entries.unionByName(daily_entries)

    def add_to(self, df: DataFrame, output_column: str) -> DataFrame:
        """Add the `lowest_price` for each row's date and plant, falling back to any plant."""
        valuation = struct(
            exact_price_per_piece(STOCK_PRICE, STOCK_UNIT).alias("cost"),
            *_VALUATION_COLUMNS,
        )
        sorted_entries = sort_array(collect_list(valuation))
        chunks = (
            self._entries.repartition(*_CHUNK_KEY)
            .groupBy(*_CHUNK_KEY)
            .agg(
                transform(sorted_entries, lambda entry: entry.dropFields("cost")).alias(
                    "_entries"
                )
            )
        )
        day = col(self._day)
        valid_entries = F.filter(
            "_entries", lambda entry: day.between(entry[VALID_FROM], entry[VALID_TO])
        )
        plant_entries = F.filter(
            "_entries", lambda entry: entry[VALUATION_AREA] == col(PLANT)
        )
        price = exact_price(f"_best.{STOCK_PRICE}", f"_best.{STOCK_UNIT}")
        keyed = self._with_list(df)
        if self._has_hot_list:
            joined = join_aggregate(keyed, chunks, _CHUNK_KEY, "left")
        else:
            joined = keyed.join(chunks, _CHUNK_KEY, "left")
        return (
            joined.withColumn("_entries", valid_entries)
            .withColumn("_best", coalesce(get(plant_entries, 0), get("_entries", 0)))
            .select(
                *df.columns, when(col("_best").isNotNull(), price).alias(output_column)
            )
        )

    def _with_list(self, df: DataFrame) -> DataFrame:
        # Rows with a null material never match a chunk; key them by date to avoid partition skew.
        is_keyed_by_date = col("_long") | isnull(MATERIAL)
        chunk_id = when(is_keyed_by_date, col(self._day)).otherwise(_ANY_DAY)
        return self._flag_long(df).select(*df.columns, chunk_id.alias("_list"))

    def _flag_long(self, df: DataFrame) -> DataFrame:
        joined = df.join(self._long, xxhash64(MATERIAL) == col("_long"), "left")
        return joined.withColumn("_long", col("_long").isNotNull())
