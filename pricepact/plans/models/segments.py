"""Customer segments by what the customers buy."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    expr,
    lit,
    sort_array,
)
from pyspark.sql.types import StructType

from pricepact.columns import CUSTOMER, MATERIAL, MATERIAL_GROUP, NET_VALUE
from pricepact.functions.codes import is_non_empty
from pricepact.functions.prices import MONEY_TYPE
from pricepact.operators.joins import join_aggregate
from pricepact.operators.ranking import with_row_index
from pricepact.sources.scratch import stored, force_materialize

NUM_SEGMENTS = 8


def segment_customers(
    lines: DataFrame, materials: DataFrame, segments: int = NUM_SEGMENTS, seed: int = 1
) -> DataFrame:
    """Each customer's turnover, k-means `segment`, and `distance` from that segment's centre.

    A customer's profile is the share of its turnover in each material group.
    """
    shares = stored(_compute_turnover_shares(lines, materials))
    return _compute_centroid_distances(
        stored(shares.join(_assign_clusters(shares, segments, seed), CUSTOMER))
    )


def _compute_turnover_shares(lines: DataFrame, materials: DataFrame) -> DataFrame:
    """Each customer's `value` in each material group, and its `share` of the `net_value`."""
    grouped = materials.filter(is_non_empty(MATERIAL_GROUP))
    groups = grouped.groupBy(MATERIAL).agg(F.min(MATERIAL_GROUP).alias("group"))
    bought = lines.filter(col(CUSTOMER).isNotNull() & (col(NET_VALUE) > 0))
    turnover = stored(
        join_aggregate(bought, groups, [MATERIAL])
        .groupBy(CUSTOMER, "group")
        .agg(F.sum(NET_VALUE).alias("value"))
    )
    totals = turnover.groupBy(CUSTOMER).agg(
        F.sum("value").cast(MONEY_TYPE).alias("net_value")
    )
    share = expr("double(value) / double(net_value)")
    return join_aggregate(turnover, totals, [CUSTOMER]).withColumn("share", share)


def _assign_clusters(shares: DataFrame, segments: int, seed: int) -> DataFrame:
    """(customer_kunnr, segment), from MLlib's k-means over sparse profiles of all the groups."""
    groups = with_row_index(shares.select("group").distinct(), "group")
    entries = sort_array(collect_list(expr("(int(number) AS number, share)")))
    profiles = stored(
        shares.join(groups, "group").groupBy(CUSTOMER).agg(entries.alias("entries"))
    )
    segments = profiles.select("entries").distinct().limit(segments).count()
    if segments < 2:
        return profiles.select(CUSTOMER, lit(0).alias("segment"))
    # SQL has no constructor for sparse vectors, but this is the form in which Parquet holds them.
    size = groups.count()
    sparse = f"0Y AS type, {size} AS size, entries.number AS indices, entries.share AS values"
    vectors = force_materialize(
        profiles.selectExpr(CUSTOMER, f"({sparse}) AS features"),
        read_as=StructType().add(CUSTOMER, "string").add("features", VectorUDT()),
    )
    means = KMeans(
        k=segments, seed=seed, maxIter=200, initSteps=5, predictionCol="segment"
    )
    return means.fit(vectors).transform(vectors).select(CUSTOMER, "segment")


def _compute_centroid_distances(assigned: DataFrame) -> DataFrame:
    """Each profile's Euclidean distance from its segment's mean, from the sparse shares alone.

    A group that the customer does not buy adds the centre's own square, so the sum starts from all
    those squares and corrects the groups that it does buy.
    """
    members = assigned.groupBy("segment").agg(count_distinct(CUSTOMER).alias("members"))
    centres = stored(
        assigned.groupBy("segment", "group")
        .agg(F.sum("share").alias("share"))
        .join(members, "segment")
        .selectExpr("segment", "group", "share / members AS centre")
    )
    lengths = centres.groupBy("segment").agg(expr("sum(centre * centre) AS squares"))
    corrections = (
        assigned.join(centres, ["segment", "group"])
        .groupBy(CUSTOMER, "net_value", "segment")
        .agg(expr("sum(share * (share - 2 * centre)) AS correction"))
    )
    return join_aggregate(corrections, lengths, ["segment"]).selectExpr(
        CUSTOMER,
        "net_value",
        "segment",
        "sqrt(greatest(squares + correction, 0)) AS distance",
    )
