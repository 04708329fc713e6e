"""Graph analyses: full-depth customer hierarchies, corporate families and duplicate materials."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_distinct,
    explode,
    lit,
    nullif,
    regexp_replace,
    struct,
    upper,
    when,
)

from pricepact.columns import AGREEMENT, CUSTOMER, MATERIAL, NET_VALUE, PARENT, SUPPLIER
from pricepact.functions.codes import null_if_empty, is_non_empty
from pricepact.functions.prices import money_sum
from pricepact.operators.graphs import (
    ContractedGraph,
    find_ancestors,
    connected_components,
    edges_by_shared_key,
    roll_up_values,
)
from pricepact.operators.joins import fan_out_join, semi_join, union_all
from pricepact.sources.scratch import stored

ANCESTOR = "ancestor_kunnr"


def compute_transitive_closure(edges: DataFrame) -> DataFrame:
    """Return every customer-ancestor pair with its shortest path length."""
    return find_ancestors(_links(edges)).toDF(CUSTOMER, ANCESTOR, "distance")


def find_hierarchy_defects(edges: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each node's parent count and depth, with `in_cycle` and `has_account` flags."""
    edges = edges.filter(is_non_empty(CUSTOMER))
    parent_count = count_distinct(null_if_empty(PARENT)).cast("int")
    nodes = edges.groupBy(CUSTOMER).agg(parent_count.alias("parent_count"))
    graph = ContractedGraph(
        _links(edges), edges.filter(col(PARENT) == "").select(CUSTOMER).toDF("node")
    )
    depths = graph.marked_ancestors().groupBy("node").agg(F.min("distance") + 1)
    cycle_nodes = graph.nodes_in_cycles().selectExpr(
        f"node AS {CUSTOMER}", "true AS in_cycle"
    )
    return (
        nodes.join(depths.toDF(CUSTOMER, "depth"), CUSTOMER, "left")
        .join(cycle_nodes, CUSTOMER, "left")
        .join(
            accounts.select(CUSTOMER, lit(True).alias("has_account")), CUSTOMER, "left"
        )
        .fillna(False)
    )


def compute_granted_node_closure(edges: DataFrame, headers: DataFrame) -> DataFrame:
    """Like `compute_transitive_closure`, but limited to ancestors referenced by agreement headers.

    Each referenced node is also included as its own ancestor.
    """
    granted_nodes = headers.filter(is_non_empty("customer_hienr")).selectExpr(
        "customer_hienr AS node"
    )
    return (
        ContractedGraph(_links(edges), granted_nodes)
        .marked_ancestors()
        .toDF(CUSTOMER, ANCESTOR, "distance")
    )


def find_missed_eligibility(
    headers: DataFrame, ancestors: DataFrame, customers: DataFrame, holdings: DataFrame
) -> DataFrame:
    """Find agreements granted to a customer or its ancestors but missing from its holdings."""
    grants = headers.selectExpr(AGREEMENT, f"customer_hienr AS {ANCESTOR}").filter(
        is_non_empty(ANCESTOR)
    )
    return (
        fan_out_join(
            semi_join(ancestors, customers, [CUSTOMER]), grants.distinct(), [ANCESTOR]
        )
        .groupBy(CUSTOMER, AGREEMENT)
        .agg(F.min(struct("distance", ANCESTOR)).alias("nearest"))
        .join(
            holdings.select(CUSTOMER, AGREEMENT).distinct(),
            [CUSTOMER, AGREEMENT],
            "left_anti",
        )
        .selectExpr(
            CUSTOMER,
            AGREEMENT,
            f"nearest.{ANCESTOR} AS hierarchy_num",
            "nearest.distance",
        )
    )


def aggregate_sales_by_customer(lines: DataFrame) -> DataFrame:
    """Sum each customer's invoiced value, both overall and under agreements."""
    agreement_value = F.sum(when(is_non_empty(AGREEMENT), col(NET_VALUE)))
    return lines.groupBy(CUSTOMER).agg(
        F.sum(NET_VALUE).alias("billed"), agreement_value.alias("agreed")
    )


def roll_up_sales(edges: DataFrame, customer_sales: DataFrame) -> DataFrame:
    """Sum the invoiced value of each node and its descendants, counting each customer once."""
    endpoints = edges.select(explode(array(CUSTOMER, PARENT)).alias(CUSTOMER))
    nodes = endpoints.filter(is_non_empty(CUSTOMER)).distinct()
    select_exprs = (f"{CUSTOMER} AS node", "1L AS members", "billed", "agreed")
    node_sales = stored(
        nodes.join(customer_sales, CUSTOMER, "left").selectExpr(*select_exprs)
    )
    combined_sales = union_all(
        [
            roll_up_values(_links(edges), node_sales),
            node_sales.selectExpr("node", "billed AS own"),
        ]
    )
    return combined_sales.groupBy(col("node").alias(CUSTOMER)).agg(
        F.sum("members").alias("member_count"),
        money_sum("own").alias("own_value"),
        money_sum("billed").alias("total_value"),
        money_sum("agreed").alias("agreement_value"),
    )


def find_corporate_families(accounts: DataFrame, edges: DataFrame) -> DataFrame:
    """Group accounts into families: connected components over hierarchy edges and group keys."""
    account_nodes = accounts.selectExpr(f"{CUSTOMER} AS node")
    account_edges = (
        edges.filter(is_non_empty(CUSTOMER) & is_non_empty(PARENT))
        .selectExpr(f"{CUSTOMER} AS node", f"{PARENT} AS other")
        .join(account_nodes, "node", "left_semi")
        .join(account_nodes.toDF("other"), "other", "left_semi")
    )
    group_keys = (
        accounts.select(CUSTOMER, "group_key_konzs")
        .toDF("node", "key")
        .filter(is_non_empty("key"))
    )
    components = connected_components(
        account_edges.unionByName(edges_by_shared_key(group_keys))
    )
    return account_nodes.join(components, "node", "left").selectExpr(
        f"node AS {CUSTOMER}",
        "coalesce(lead, node) AS family_kunnr",
        "coalesce(size, 1) AS family_size",
    )


def find_duplicate_materials(materials: DataFrame) -> DataFrame:
    """Cluster materials that share a barcode, or a supplier and part number."""
    part_number = upper(
        regexp_replace("manufacturer_part_no_mfrpn", "[^A-Za-z0-9]", "")
    )
    # Normalized part numbers are alphanumeric, so the colon delimiter prevents key collisions.
    match_keys = array(
        concat(nullif(part_number, lit("")), lit(":"), null_if_empty(SUPPLIER)),
        concat(lit(":"), null_if_empty("eanupc_ean11")),
    )
    material_keys = (
        materials.select(MATERIAL, explode(match_keys)).toDF("node", "key").dropna()
    )
    return connected_components(edges_by_shared_key(material_keys)).selectExpr(
        f"node AS {MATERIAL}", "lead AS lead_matnr", "size AS cluster_size"
    )


def _links(edges: DataFrame) -> DataFrame:
    valid_edges = edges.filter(is_non_empty(CUSTOMER) & is_non_empty(PARENT))
    return valid_edges.select(CUSTOMER, PARENT).toDF("node", "parent")
