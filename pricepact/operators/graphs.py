"""Graph traversal, transitive closure and connected components over edge DataFrames."""

from collections.abc import Hashable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    struct,
)

from pricepact.operators.joins import join_aggregate, has_hot_key, union_all
from pricepact.sources.scratch import stored, materialize_concurrently

EDGES_PER_TASK = 200_000


def expand_hierarchy(
    start_nodes: DataFrame, edges: DataFrame, levels: Sequence[int]
) -> DataFrame:
    """Return every path from each start `node` along `edges` (parent, node, ...), one hop per level.

    Each hop adds the edge's columns as `level_<n>_<column>`; they are null once a path has ended at
    a leaf. Spark cannot split a skewed key on the nullable side of an outer join, so if any parent
    is a hot key, leaves get a placeholder edge and inner joins are used instead.
    """
    join_edges, join_type = stored(edges), "left"
    if has_hot_key(join_edges, ["parent"]):
        leaves = (
            join_edges.selectExpr(
                "stack(2, parent, true, node, false) AS (parent, has_child)"
            )
            .union(start_nodes.selectExpr("node", "false"))
            .groupBy("parent")
            .agg(bool_or("has_child").alias("has_child"))
            .filter("NOT has_child")
        )
        join_edges = stored(union_all([join_edges, leaves.select("parent")]))
        join_type = "inner"
    edge_columns = [column for column in edges.columns if column != "parent"]
    paths = start_nodes.withColumn("_tip", col("node"))
    for level in levels:
        level_columns = (
            f"{column} AS level_{level}_{column}" for column in edge_columns
        )
        paths = paths.join(
            join_edges.selectExpr("parent AS _tip", *level_columns), "_tip", join_type
        )
        paths = paths.withColumn("_tip", coalesce(f"level_{level}_node", "_tip"))
    return paths.drop("_tip")


class ContractedGraph:
    """A graph of `edges` (node, parent) with its single-parent chains contracted.

    A chain ends at a *junction*: a `marked` node, or one with zero or multiple parents. Each node's
    junction is found by pointer doubling, which stores one row per node per pass. The transitive
    closure covers junctions only, so a deep tree takes O(n log n) rows instead of O(n^2).
    """

    def __init__(self, edges: DataFrame, marked: DataFrame):
        edges, self._marked = materialize_concurrently(
            edges.distinct(), marked.select("node").distinct()
        )
        node_refs = union_all(
            [
                edges,
                edges.selectExpr("parent AS node"),
                self._marked.selectExpr("*", "1 AS mark"),
            ]
        )
        nodes = stored(
            node_refs.groupBy("node").agg(
                F.max("parent").alias("parent"),
                expr("count(parent) <> 1 OR count(mark) > 0 AS arrived"),
            )
        )
        junctions = nodes.filter("arrived").select("node")
        first_hop_exprs = (
            "if(arrived, node, parent) AS target",
            "int(NOT arrived) AS distance",
        )
        self._passes = _build_jump_tables(
            nodes.selectExpr("node", *first_hop_exprs, "arrived")
        )
        self._ends = self._passes[-1].filter("arrived").drop("arrived")
        # (node, parent, target, distance): from a junction through a parent to the next junction.
        self._hops = stored(
            edges.join(junctions, "node")
            .join(self._ends.withColumnRenamed("node", "parent"), "parent")
            .withColumn("distance", col("distance") + 1)
        )
        junction_edges = self._hops.selectExpr("node", "target AS parent", "distance")
        self_paths = junctions.selectExpr("node", "node AS ancestor", "0 AS distance")
        self._lineage = _find_weighted_ancestors(junction_edges).union(self_paths)

    def marked_ancestors(self) -> DataFrame:
        """Return (node, ancestor, distance) for marked ancestors, including the node if marked."""
        marked_paths = self._lineage.join(self._marked.toDF("ancestor"), "ancestor")
        junction_paths = marked_paths.selectExpr(
            "node AS target", "ancestor", "distance AS _onward"
        )
        return self._ends.join(junction_paths, "target").selectExpr(
            "node", "ancestor", "distance + _onward AS distance"
        )

    def nodes_in_cycles(self) -> DataFrame:
        """Return the nodes that are part of a cycle, including self-loops."""
        return_paths = self._lineage.selectExpr("node AS target", "ancestor AS node")
        cycle_nodes = stored(
            self._hops.join(return_paths, ["node", "target"]).selectExpr(
                "parent AS node"
            )
        )
        if not cycle_nodes.isEmpty():
            cycle_nodes = self._along_chains(cycle_nodes)
        return cycle_nodes.union(self.nodes_in_rings()).distinct()

    def nodes_in_rings(self) -> DataFrame:
        """Return the nodes of cycles that contain no junction."""
        return (
            self._passes[-1]
            .filter("NOT arrived")
            .selectExpr("target AS node")
            .distinct()
        )

    def totals(self, values: DataFrame) -> DataFrame:
        """Sum `values` as in `roll_up_values`. Every cycle must contain a junction."""

        def sum_by_node(*dfs: DataFrame) -> DataFrame:
            sums = (
                F.sum(column).alias(column)
                for column in values.columns
                if column != "node"
            )
            return union_all(dfs).groupBy("node").agg(*sums)

        # Each pass doubles the depth of the chains included in a node's sums.
        subtotals = stored(values)
        for jumps in self._passes[:-1]:
            propagated = subtotals.join(
                jumps.filter("NOT arrived").select("node", "target"), "node"
            )
            subtotals = stored(
                sum_by_node(
                    subtotals,
                    propagated.drop("node").withColumnRenamed("target", "node"),
                )
            )
        # Propagate each junction's subtotal to each of its ancestors exactly once.
        parents = self._hops.selectExpr("node AS ancestor", "parent")
        chain_starts = (
            self._lineage.join(parents, "ancestor").select("node", "parent").distinct()
        )
        ancestors = stored(self._along_chains(chain_starts.toDF("junction", "node")))
        contributions = ancestors.join(
            subtotals.withColumnRenamed("node", "junction"), "junction"
        )
        # Avoid double counting: an ancestor of its own junction already gets its subtotal from it.
        node_junctions = self._ends.selectExpr("node", "target AS junction")
        cycle_nodes = ancestors.join(node_junctions, ["node", "junction"], "left_semi")
        return sum_by_node(
            subtotals.join(cycle_nodes, "node", "left_anti"),
            contributions.drop("junction"),
        )

    def _along_chains(self, df: DataFrame) -> DataFrame:
        """Replicate each distinct row for every node from its `node` up to its junction."""
        # Any distance along a chain is a sum of the jump tables' strides.
        for jumps in self._passes[:-1]:
            expanded = df.join(jumps, "node").withColumn(
                "node", explode(array("node", "target"))
            )
            df = expanded.select(df.columns).distinct()
        return df


def roll_up_values(edges: DataFrame, values: DataFrame) -> DataFrame:
    """Sum `values` (node, ...) over each node and all its descendants in `edges`.

    Each descendant is counted once, even if it is connected by multiple paths. The transitive
    closure is only computed for nodes with multiple parents and for one node per cycle.
    """
    edges = stored(edges.filter("node <> parent").distinct())
    graph = ContractedGraph(edges, edges.limit(0))
    if not (cycle_nodes := graph.nodes_in_rings()).isEmpty():
        components = connected_components(
            edges.join(cycle_nodes, "node").toDF("node", "other")
        )
        graph = ContractedGraph(edges, components.selectExpr("lead AS node"))
    return graph.totals(values)


def _build_jump_tables(jumps: DataFrame) -> list[DataFrame]:
    """Build jump tables (node, target, distance, arrived) for strides of 1, 2, 4 and so on.

    Stops when no more nodes reach a junction and the number of distinct unresolved targets stops
    decreasing. Those targets are then exactly the nodes of cycles without a junction.
    """
    jump_tables, prev_counts = [jumps], None
    while True:
        counts = (
            jumps.filter("NOT arrived")
            .selectExpr("count(*)", "count(DISTINCT target)")
            .first()
        )
        if counts[0] == 0 or counts == prev_counts:
            return jump_tables
        next_hops = jumps.toDF("_via", "target", "_onward", "arrived")
        extended_jumps = (
            jumps.filter("NOT arrived")
            .selectExpr("node", "target AS _via", "distance")
            .join(next_hops, "_via")
            .selectExpr("node", "target", "distance + _onward", "arrived")
        )
        jumps = stored(jumps.filter("arrived").union(extended_jumps))
        prev_counts = counts
        jump_tables.append(jumps)


def _find_weighted_ancestors(edges: DataFrame) -> DataFrame:
    """Find ancestors as in `find_ancestors`, for weighted `edges` (node, parent, distance)."""

    def keep_shortest(paths: DataFrame) -> DataFrame:
        shortest = F.min(struct("distance", "links")).alias("best")
        pairs = (
            paths.filter("node <> ancestor").groupBy("node", "ancestor").agg(shortest)
        )
        return stored(pairs.select("node", "ancestor", "best.*"))

    known_paths = keep_shortest(
        edges.selectExpr("node", "parent AS ancestor", "distance", "1 AS links")
    )
    max_hops = 1
    while not (frontier := known_paths.filter(col("links") == max_hops)).isEmpty():
        extended_paths = (
            frontier.selectExpr("node", "ancestor AS _via", "distance AS _so_far")
            .join(known_paths.withColumnRenamed("node", "_via"), "_via")
            .selectExpr("node", "ancestor", "distance + _so_far", f"links + {max_hops}")
        )
        known_paths = keep_shortest(known_paths.union(extended_paths))
        max_hops = max_hops * 2
    return known_paths.drop("links")


def find_ancestors(edges: DataFrame) -> DataFrame:
    """Return the transitive closure of `edges` (node, parent) as (node, ancestor, distance).

    Each pass doubles the distance covered by extending the longest known paths with every known
    path, so depth d takes about log2(d) passes. Only shortest paths are kept, which guarantees
    termination on cyclic graphs.
    """
    return _find_weighted_ancestors(edges.withColumn("distance", lit(1)))


def edges_by_shared_key(members: DataFrame) -> DataFrame:
    """Connect `members` (node, key) that share a key, using one edge (node, other) per member."""
    hubs = (
        members.groupBy("key")
        .agg(F.min("node").alias("other"), F.max("node").alias("_last"))
        .filter("other <> _last")
    )
    return join_aggregate(members, hubs, ["key"]).select("node", "other")


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return (node, lead, size) for each node connected to another by `edges` (node, other).

    `lead` is the component's lowest node ID. Uses randomised contraction (Bögeholz, Brand and
    Todor, 2020): each node merges into the node with the lowest hash among itself and its
    neighbours. The graph shrinks by a constant fraction per pass, regardless of its shape. Once at
    most `edges_per_task` edges remain, one task merges them to avoid a long tail of tiny passes.
    """
    merges = []
    graph = _to_simple_graph(edges)
    while graph.count() > edges_per_task:
        merges.append(stored(_choose_merge_targets(graph, seed=len(merges))))
        for endpoint in ("node", "other"):
            joined = graph.join(merges[-1].toDF(endpoint, "_into"), endpoint)
            graph = joined.drop(endpoint).withColumnRenamed("_into", endpoint)
        graph = _to_simple_graph(graph)
    labels = _label_with_union_find(graph)
    for merge_targets in reversed(merges):
        relabelled = merge_targets.join(labels.toDF("label", "_final"), "label", "left")
        labels = relabelled.selectExpr("node", "coalesce(_final, label) AS label")
    labels = stored(labels)
    components = labels.groupBy("label").agg(
        F.min("node").alias("lead"), count("*").alias("size")
    )
    return join_aggregate(labels, components, ["label"]).drop("label")


def _to_simple_graph(edges: DataFrame) -> DataFrame:
    """Deduplicate edges regardless of direction and drop self-loops."""
    sorted_endpoints = ("least(node, other) AS node", "greatest(node, other) AS other")
    return stored(
        edges.filter("node <> other").selectExpr(*sorted_endpoints).distinct()
    )


def _choose_merge_targets(graph: DataFrame, seed: int) -> DataFrame:
    """Return (node, label), where `label` has the lowest hash among the node and its neighbours."""
    sort_keys = (
        f"(xxhash64({endpoint}, {seed}) AS hash, {endpoint} AS id)"
        for endpoint in ("node", "other")
    )
    endpoints = graph.selectExpr(
        "explode(array(node, other)) AS _end",
        f"least({', '.join(sort_keys)}) AS _lowest",
    )
    return endpoints.groupBy("_end").agg(F.min("_lowest")["id"]).toDF("node", "label")


def _label_with_union_find(graph: DataFrame) -> DataFrame:
    """Return component labels (node, label) using union-find. The graph must fit in one task."""

    def label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents: dict[Hashable, Hashable] = {}

        def find_root(node: Hashable) -> Hashable:
            while (parent := parents.setdefault(node, node)) != node:
                parents[node] = parents[parent]
                node = parent
            return node

        for batch in batches:
            for node, other in zip(
                batch["node"].to_pylist(), batch["other"].to_pylist()
            ):
                parents[find_root(node)] = find_root(other)
        if parents:
            columns = {"node": list(parents), "other": list(map(find_root, parents))}
            yield pa.record_batch(columns, batch.schema)

    return (
        graph.coalesce(1)
        .mapInArrow(label_components, graph.schema)
        .toDF("node", "label")
    )
