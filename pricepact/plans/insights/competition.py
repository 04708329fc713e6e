"""Compute how often each agreement is the cheapest one available to its customers.

An agreement has one offer per customer and material, so enumerating all offers would require the
full join. To avoid that, each customer's agreements are split into four tiers:

0. the broad agreement with the most materials,
1. other large broad agreements,
2. small broad agreements,
3. *narrow* agreements, which have few customers or few materials.

Customers with the same agreements from tier 0 through a given tier form a *group*, and that tier's
offers are generated once per group. National agreements are therefore compared once per distinct
set, regardless of which smaller agreements accompany them. Each group looks up the best offers of
its ancestor groups and counts the customers for which it has a competing or cheaper offer.

Offers only compete if they share a material and a top-tier group, their *root*. All comparisons can
therefore run in a single shuffle. If a root has too many offers of one material for a single task,
the plan falls back to joining the tiers one at a time.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_min,
    coalesce,
    col,
    count,
    expr,
    get,
    inline,
    lead,
    least,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from pricepact.columns import AGREEMENT, CUSTOMER, MATERIAL
from pricepact.operators.joins import join_aggregate, fan_out_join, has_hot_key
from pricepact.operators.sets import set_fingerprint
from pricepact.sources.scratch import stored

NARROW_LIMIT = 8

_UPPER_TIERS = (0, 1, 2)
_LEVELS = ("level_0", "level_1", "level_2", "level_3")
_COMPETITION_KEY = ["tier", "group", MATERIAL]


def compute_win_share(
    holdings: DataFrame, costs: DataFrame, narrow_limit: int = NARROW_LIMIT
) -> DataFrame:
    """Count each agreement's total, uncontested and lowest-cost offers (including ties).

    `holdings` must be unique by customer and agreement. `costs` contains the exact `cost` for each
    agreement and material.
    """
    agreement_sizes = stored(
        holdings.groupBy(AGREEMENT)
        .agg(count("*").alias("customers"))
        .join(costs.groupBy(AGREEMENT).agg(count("*").alias("materials")), AGREEMENT)
        .withColumn("broad", least("customers", "materials") > narrow_limit)
    )
    groups = _build_customer_groups(
        stored(_with_tiers(holdings.join(agreement_sizes, AGREEMENT)))
    )
    offers = stored(fan_out_join(groups, costs, [AGREEMENT]))
    is_skewed = has_hot_key(_with_levels(offers), [MATERIAL, _LEVELS[0]])
    contested_offers = (
        _compare_offers_with_joins(offers)
        if is_skewed
        else _compare_offers_with_windows(offers)
    )
    competition_counts = contested_offers.groupBy(AGREEMENT).agg(
        expr("sum(if(rivals, customers, met)) AS rivalled"),
        expr("sum(if(cost > lowest, customers, beaten)) AS undercut"),
    )
    return agreement_sizes.join(competition_counts, AGREEMENT, "left").selectExpr(
        AGREEMENT,
        "customers * materials AS offer_count",
        "customers * materials - coalesce(rivalled, 0) AS sole_count",
        "customers * materials - coalesce(undercut, 0) AS best_count",
    )


def _with_tiers(holdings: DataFrame) -> DataFrame:
    """Assign a tier to each of a customer's agreements.

    A broad agreement is large if its material count exceeds the geometric mean of the counts of
    the customer's largest and smallest broad agreements.
    """
    size_bounds = (
        holdings.filter("broad")
        .groupBy(CUSTOMER)
        .agg(
            expr(f"max((materials, {AGREEMENT})) AS most"),
            F.min("materials").alias("fewest"),
        )
    )
    tier = f"""CASE WHEN NOT broad THEN 3 WHEN {AGREEMENT} = most.{AGREEMENT} THEN 0
        WHEN materials > sqrt(double(most.materials) * fewest) THEN 1 ELSE 2 END AS tier"""
    return join_aggregate(holdings, size_bounds, [CUSTOMER], "left").selectExpr(
        CUSTOMER, AGREEMENT, tier
    )


def _build_customer_groups(holdings: DataFrame) -> DataFrame:
    """Return each group's own agreements with its customer count and ancestor groups (`above`)."""
    tier_fingerprints = (
        set_fingerprint(AGREEMENT, "tier", among=f"tier <= {n}")
        for n in (*_UPPER_TIERS, 3)
    )
    paths = holdings.groupBy(CUSTOMER).agg(array(*tier_fingerprints).alias("path"))
    return (
        join_aggregate(holdings, paths, [CUSTOMER])
        .selectExpr(
            AGREEMENT, "tier", "path[tier] AS group", "slice(path, 1, tier) AS above"
        )
        .groupBy(AGREEMENT, "tier", "group", "above")
        .agg(count("*").alias("customers"))
    )


def _with_levels(offers: DataFrame) -> DataFrame:
    """Add a group hash per level, from each offer's root to its own group; deeper levels are null.

    A hash only needs to be unique within the same material and parent, so 64 bits are enough.
    """
    path = array_append("above", col("group"))
    level_hashes = {
        level: when(col("tier") >= tier, xxhash64(get(path, tier)))
        for tier, level in enumerate(_LEVELS)
    }
    return offers.withColumns(level_hashes)


def _compare_offers_with_windows(offers: DataFrame) -> DataFrame:
    """Find contested offers using nested windows that share one shuffle and one sort.

    Equivalent to `_compare_offers_with_joins`.
    """
    *subtree_windows, group_window = (
        Window.partitionBy(MATERIAL, *_LEVELS[: n + 1]) for n in range(len(_LEVELS))
    )
    cost_window = group_window.orderBy("cost")
    ranked_offers = (
        _with_levels(offers)
        .repartition(MATERIAL, _LEVELS[0])
        .select(
            "*",
            row_number().over(cost_window).alias("place"),
            F.min("cost").over(cost_window).alias("best"),
            lead("cost").over(cost_window).alias("next"),
        )
    )
    for tier in _UPPER_TIERS:
        tier_min_cost = F.min(when(col("tier") == tier, col("cost"))).over(
            subtree_windows[tier]
        )
        ranked_offers = ranked_offers.withColumn(
            f"best_{tier}", when(col("tier") > tier, tier_min_cost)
        )

    def sum_lower_tier_counts(field_name: str) -> Column:
        tier_sums = (
            F.sum(
                when(col("place") == 1, _challenge_counts_for_tier(tier)[field_name])
            ).over(subtree_windows[tier])
            for tier in _UPPER_TIERS
        )
        return get(array(*tier_sums), col("tier")).alias(field_name)

    ancestor_min_cost = _min_cost_across_tiers(_UPPER_TIERS)
    return ranked_offers.select(
        AGREEMENT,
        "customers",
        "cost",
        (expr("place > 1 OR next IS NOT NULL") | ancestor_min_cost.isNotNull()).alias(
            "rivals"
        ),
        least("best", ancestor_min_cost).alias("lowest"),
        sum_lower_tier_counts("met"),
        sum_lower_tier_counts("beaten"),
    ).filter("rivals OR met > 0")


def _compare_offers_with_joins(offers: DataFrame) -> DataFrame:
    """Return offers contested for at least one customer, with their group's competition stats."""
    group_stats = stored(_compute_group_cost_stats(offers))
    contested = group_stats.join(
        _count_lower_tier_challenges(group_stats), _COMPETITION_KEY, "left"
    ).filter("rivals OR met > 0")
    outcomes = contested.select(*_COMPETITION_KEY, "rivals", "lowest", "met", "beaten")
    return join_aggregate(offers, outcomes, _COMPETITION_KEY)


def _compute_group_cost_stats(offers: DataFrame) -> DataFrame:
    """Compute the minimum cost (`best`) per group and material, and that of each ancestor tier.

    `rivals` and `lowest` apply to every customer in the group and ignore lower-tier offers.
    """
    group_costs = stored(
        offers.groupBy(*_COMPETITION_KEY, "above", "customers").agg(
            F.min("cost").alias("best"), (count("*") > 1).alias("rivals")
        )
    )
    group_stats = group_costs
    for tier in _UPPER_TIERS:
        cost_col = f"best_{tier}"
        tier_costs = group_costs.filter(f"tier = {tier}").selectExpr(
            "group AS _up", MATERIAL, f"best AS {cost_col}"
        )
        # Groups with no ancestor in this tier join on their own key to avoid null-key skew.
        keyed_stats = group_stats.withColumn(
            "_up", coalesce(get("above", tier), "group")
        )
        joined_stats = keyed_stats.join(tier_costs, ["_up", MATERIAL], "left")
        group_stats = joined_stats.withColumn(
            cost_col, expr(f"if(tier > {tier}, {cost_col}, NULL)")
        )
    ancestor_min_cost = _min_cost_across_tiers(_UPPER_TIERS)
    return group_stats.drop("_up").withColumns(
        {
            "rivals": col("rivals") | ancestor_min_cost.isNotNull(),
            "lowest": least("best", ancestor_min_cost),
        }
    )


def _min_cost_across_tiers(tiers: tuple[int, ...]) -> Column:
    return array_min(array(*(f"best_{tier}" for tier in tiers)))


def _challenge_counts_for_tier(tier: int) -> Column:
    """Build a struct of a group's customer counts against an ancestor tier's best offer.

    `met` counts customers with a competing offer and `beaten` those with a cheaper one. Each
    customer is counted only by the first tier that qualifies.
    """
    tier_min_cost = col(f"best_{tier}")
    intermediate_cost = _min_cost_across_tiers(_UPPER_TIERS[tier + 1 :])
    is_first_undercut = (col("best") < tier_min_cost) & (
        intermediate_cost.isNull() | (intermediate_cost >= tier_min_cost)
    )
    counts = struct(
        lit(tier).alias("tier"),
        get("above", tier).alias("group"),
        when(intermediate_cost.isNull(), col("customers")).alias("met"),
        when(is_first_undercut, col("customers")).alias("beaten"),
    )
    return when(tier_min_cost.isNotNull(), counts)


def _count_lower_tier_challenges(group_stats: DataFrame) -> DataFrame:
    """Count customers whose lower tiers contest (`met`) or undercut (`beaten`) a group's best."""
    tier_counts = array_compact(array(*map(_challenge_counts_for_tier, _UPPER_TIERS)))
    return (
        group_stats.select(MATERIAL, inline(tier_counts))
        .groupBy(_COMPETITION_KEY)
        .agg(F.sum("met").alias("met"), F.sum("beaten").alias("beaten"))
    )
