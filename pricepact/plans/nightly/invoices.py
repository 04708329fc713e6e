"""Process incremental invoice loads containing new, late-arriving, corrected and duplicate lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from pricepact.columns import DELIVERY, DOCUMENT, INVOICE_DATE, ITEM, MATERIAL
from pricepact.operators.ranking import latest_per_key
from pricepact.sources.publishing import TableStore
from pricepact.sources.scans import fits_broadcast
from pricepact.sources.scratch import stored

TOP_ITEM_CODE = "material_group_2_mvgr2"
FIRST_TOP_ITEM_YEAR = "2012"
LINE_KEY = (DOCUMENT, ITEM)
CURRENT_LINES_TABLE = "current_invoice_lines"


def invoice_extract(deliveries: DataFrame) -> DataFrame:
    """Select the three columns needed to compute top-item codes from all deliveries."""
    return deliveries.select(MATERIAL, INVOICE_DATE, TOP_ITEM_CODE)


def qualifies_for_top_item(start_year: str = FIRST_TOP_ITEM_YEAR) -> Column:
    """Return a predicate for rows with a non-null material, invoiced in or after `start_year`."""
    return col(MATERIAL).isNotNull() & (col(INVOICE_DATE) >= start_year)


def compute_top_items(
    extract: DataFrame, start_year: str = FIRST_TOP_ITEM_YEAR
) -> DataFrame:
    """Return the maximum top-item code per material from `start_year` onward."""
    # Spark uses a sort aggregate for max on strings, so deduplicate with a hash aggregate first.
    # The filter on the count prevents the optimizer from removing that step.
    code_counts = (
        extract.filter(qualifies_for_top_item(start_year))
        .groupBy(MATERIAL, TOP_ITEM_CODE)
        .count()
    )
    return (
        code_counts.filter("count > 0")
        .groupBy(MATERIAL)
        .agg(F.max(TOP_ITEM_CODE).alias("top_item"))
    )


def get_latest_lines(deliveries: DataFrame) -> DataFrame:
    """Deduplicate invoice lines, keeping the version with the highest delivery number."""
    value_cols = [
        name for name in deliveries.columns if name not in (*LINE_KEY, "loaded_at")
    ]
    # A document's lines share most values, so co-locating them improves shuffle compression.
    # Large documents are still split across partitions, in ranges of 1,000 item numbers.
    bucketed = deliveries.selectExpr(
        *LINE_KEY, *value_cols, f"left({ITEM}, length({ITEM}) - 3) AS _part"
    )
    repartitioned = bucketed.repartition(DOCUMENT, "_part")
    return latest_per_key(repartitioned, [*LINE_KEY, "_part"], DELIVERY).drop("_part")


def merge_deliveries(store: TableStore, deliveries: DataFrame) -> DataFrame:
    """Upsert deliveries into the current lines table, which stays readable during the merge.

    For a batch small enough to broadcast, only lines whose keys appear in it are shuffled.
    """
    incoming = deliveries.drop("loaded_at")
    if store.label(CURRENT_LINES_TABLE) is None:
        return store.publish(CURRENT_LINES_TABLE, get_latest_lines(incoming))
    existing = store.read(CURRENT_LINES_TABLE)
    incoming = stored(incoming)
    if fits_broadcast(incoming):
        incoming_keys = broadcast(incoming.select(*LINE_KEY).distinct())
        affected = existing.join(
            incoming_keys, list(LINE_KEY), "left_semi"
        ).unionByName(incoming)
        merged = get_latest_lines(affected).unionByName(
            existing.join(incoming_keys, list(LINE_KEY), "left_anti")
        )
    else:
        merged = get_latest_lines(existing.unionByName(incoming))
    return store.publish(CURRENT_LINES_TABLE, merged)
