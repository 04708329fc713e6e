"""Filter, flatten and traverse the customer pricing hierarchy."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pricepact.columns import CUSTOMER, ORGANIZATION, PARENT
from pricepact.functions.codes import last_non_empty, zero_pad
from pricepact.functions.dates import in_force
from pricepact.operators.graphs import expand_hierarchy
from pricepact.rules import CUSTOMER_WIDTH, HOME_ORGANIZATION

PRICING_HIERARCHY = "A"
LEVELS = (1, 2, 3, 4, 5)

# Per-level output column suffixes, mapped to their source columns in the accounts table.
_LEVEL_DETAILS = {
    "name": "name_name1",
    "grp_key": "group_key_konzs",
    "acct_grp": "account_group_ktokd",
}


def filter_pricing_links(
    links: DataFrame, organization: str = HOME_ORGANIZATION
) -> DataFrame:
    """Return the organization's pricing hierarchy links, regardless of validity period."""
    return links.filter(
        (col("custhierarchy_type_hityp") == PRICING_HIERARCHY)
        & (col(ORGANIZATION) == organization)
    )


def get_active_edges(
    links: DataFrame, run_day: str, organization: str = HOME_ORGANIZATION
) -> DataFrame:
    """Return the child-to-parent edges valid on `run_day`; an empty parent marks a root."""
    return (
        filter_pricing_links(links, organization)
        .filter(in_force(run_day))
        .select(CUSTOMER, PARENT)
    )


def flatten(edges: DataFrame, accounts: DataFrame) -> DataFrame:
    """Flatten the hierarchy to one row per path from a root to a leaf or to the fifth level.

    Nodes without an account are excluded. `customer_kunnr` is the last customer on the path.
    """
    attribute_exprs = (f"{column} AS {name}" for name, column in _LEVEL_DETAILS.items())
    nodes = edges.join(accounts, CUSTOMER).selectExpr(
        f"{PARENT} AS parent", f"{CUSTOMER} AS node", *attribute_exprs
    )
    roots = nodes.filter("parent = ''").selectExpr(
        "node", *(f"{name} AS level_1_{name}" for name in ("node", *_LEVEL_DETAILS))
    )
    columns = []
    for level in LEVELS:
        columns.append(f"level_{level}_node AS {level_column(level)}")
        columns.extend(f"level_{level}_{name}" for name in _LEVEL_DETAILS)
    paths = expand_hierarchy(roots, nodes, LEVELS[1:]).selectExpr(*columns)
    return paths.withColumn(CUSTOMER, last_non_empty(*map(level_column, LEVELS)))


def find_path_ends(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return (node, customer_kunnr) for the end of each path, up to four levels below `node`.

    A node without children maps to itself, even if it is not in the hierarchy.
    """
    links = edges.selectExpr(f"{PARENT} AS parent", f"{CUSTOMER} AS node")
    end_node = last_non_empty("node", *(f"level_{level}_node" for level in LEVELS[1:]))
    paths = expand_hierarchy(nodes, links, LEVELS[1:])
    return paths.select("node", zero_pad(end_node, CUSTOMER_WIDTH).alias(CUSTOMER))


def level_column(level: int) -> str:
    """Return the name of the customer number column for `level` in the flattened table."""
    return f"level_{level}_{CUSTOMER}"
