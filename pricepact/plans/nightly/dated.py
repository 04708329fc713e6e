"""Point-in-time lookups that reproduce the nightly tables for the requested rows only.

Running the nightly jobs for every invoice or request date would take thousands of runs.
Instead, each rule produces validity periods, and the requested dates are matched against them.
Accounts and materials always use the current snapshot.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, expr, lit

from pricepact.columns import (
    AGREEMENT,
    CUSTOMER,
    MATERIAL,
    PARENT,
    PRICE_LIST,
    RATE,
    RECORD,
    ELIGIBILITY_TYPE,
    UNIT,
    VALID_FROM,
    VALID_TO,
)
from pricepact.functions.codes import last_non_empty, null_if_empty, zero_pad
from pricepact.functions.dates import in_force
from pricepact.functions.prices import is_valid_price, lowest_price
from pricepact.operators.joins import (
    join_aggregate,
    fan_out_join,
    semi_join,
    optional_join,
    filter_by_sketch,
    union_all,
    with_sketch,
)
from pricepact.operators.periods import (
    with_validity_flag,
    point_in_time_join,
    merge_periods,
    clip_periods,
)
from pricepact.plans.nightly import conditions, customers, pricing
from pricepact.plans.nightly.conditions import MATCH_KEY, PRICING_DATE
from pricepact.plans.nightly.hierarchy import LEVELS, filter_pricing_links
from pricepact.rules import (
    CUSTOMER_WIDTH,
    DIRECT,
    DISTRICT,
    HIERARCHY,
    HOME_ORGANIZATION,
    NO_DATE,
    OFFICE,
)
from pricepact.sources.extracts import Extracts
from pricepact.sources.scratch import stored

DAY = "day"

_VALIDITY_COLUMNS = (VALID_FROM, VALID_TO)


class DatedCustomers:
    """Point-in-time lookups for the customer hierarchy and customer eligibility."""

    def __init__(self, extracts: Extracts, organization: str = HOME_ORGANIZATION):
        self._extracts = extracts
        self._organization = organization

    def between(self, start_date: str, end_date: str) -> "DatedCustomers":
        """Return a copy pruned to the inclusive date range, with identical results in that range."""
        filtered = _filter_valid_between(
            self._extracts, start_date, end_date, "agreement_scopes", "hierarchy_links"
        )
        return DatedCustomers(filtered, self._organization)

    def flag_eligible(self, df: DataFrame, date_col: str, flag_col: str) -> DataFrame:
        """Add `flag_col`: whether the customer was eligible for the agreement on the row's date."""
        df = stored(df)
        periods = stored(self._holding_periods(df, [AGREEMENT]))
        predicates = {"_held": "NOT if_childless", "_held_if_childless": "if_childless"}
        for name, predicate in predicates.items():
            df = with_validity_flag(
                df, periods.filter(predicate), [AGREEMENT, CUSTOMER], date_col, name
            )
        is_eligible = expr("_held OR (_held_if_childless AND NOT _has_children)")
        flagged = self._flag_parents(df, date_col).withColumn(flag_col, is_eligible)
        return flagged.drop(*predicates, "_has_children")

    def holdings(self, lookup_keys: DataFrame) -> DataFrame:
        """Return the agreements and eligibility types for each requested customer and date."""
        candidates = point_in_time_join(
            lookup_keys, self._holding_periods(lookup_keys, []), [CUSTOMER], DAY
        )
        eligible = self._flag_parents(candidates, DAY).filter(
            "NOT (if_childless AND _has_children)"
        )
        return eligible.select(CUSTOMER, DAY, AGREEMENT, ELIGIBILITY_TYPE).distinct()

    def path_ends(self, nodes: DataFrame) -> DataFrame:
        """Return distinct (node, day, customer_kunnr): a point-in-time `hierarchy.find_path_ends`."""
        links = filter_pricing_links(
            self._extracts["hierarchy_links"], self._organization
        )
        edges = links.selectExpr(
            f"{PARENT} AS tip", f"{CUSTOMER} AS child", *_VALIDITY_COLUMNS
        )
        paths = stored(
            nodes.selectExpr("node", DAY, "node AS tip", "node AS deepest").distinct()
        )
        path_updates = {
            "tip": col("child"),
            "deepest": coalesce(null_if_empty("child"), "deepest"),
        }
        completed_paths = []
        for _ in LEVELS[1:]:
            children = (
                point_in_time_join(paths, edges, ["tip"], DAY)
                .drop(*_VALIDITY_COLUMNS)
                .distinct()
            )
            expanded = stored(optional_join(paths, children, ["tip", DAY]))
            completed_paths.append(expanded.filter("child IS NULL"))
            paths = (
                expanded.filter("child IS NOT NULL")
                .withColumns(path_updates)
                .drop("child")
            )
        end_node = zero_pad("deepest", CUSTOMER_WIDTH).alias(CUSTOMER)
        return (
            union_all([*completed_paths, paths])
            .select("node", DAY, end_node)
            .distinct()
        )

    @cached_property
    def _links(self) -> DataFrame:
        """Merged validity periods for each account-to-parent link in the pricing hierarchy."""
        links = filter_pricing_links(
            self._extracts["hierarchy_links"], self._organization
        )
        account_links = links.join(
            self._extracts["customer_accounts"], CUSTOMER, "left_semi"
        )
        return stored(merge_periods(account_links, [CUSTOMER, PARENT]))

    def _flag_parents(self, df: DataFrame, date_col: str) -> DataFrame:
        parents = self._links.selectExpr(f"{PARENT} AS {CUSTOMER}", *_VALIDITY_COLUMNS)
        return with_validity_flag(df, parents, [CUSTOMER], date_col, "_has_children")

    def _holding_periods(
        self, lookup_keys: DataFrame, extra_keys: Sequence[str]
    ) -> DataFrame:
        """Return the agreement eligibility periods for each requested customer.

        `if_childless` marks periods that apply only on dates when the customer is a leaf node.
        """
        served = customers.get_served_customers(
            self._extracts["customer_accounts"], self._organization
        )
        accounts = stored(
            lookup_keys.select(*extra_keys, CUSTOMER).distinct().join(served, CUSTOMER)
        )
        customer_keys = customers.explode_customer_route_keys(
            accounts, DIRECT, DISTRICT, OFFICE
        )
        ancestor_keys = accounts.join(_get_ancestor_route_keys(self._links), CUSTOMER)
        join_keys = [*extra_keys, *customers.ROUTE_KEY]
        route_keys = union_all(
            [customer_keys.withColumn("if_childless", lit(False)), ancestor_keys]
        )

        header_period = ["customer_valid_from", "customer_valid_to"]
        grants = customers.build_grants(
            self._extracts["agreement_scopes"], self._organization
        )
        grant_periods = (
            clip_periods(grants.dropna(subset=header_period), *header_period)
            .withColumnsRenamed({VALID_FROM: "_from", VALID_TO: "_to"})
            .distinct()
        )
        matched = fan_out_join(
            route_keys.select(*join_keys, CUSTOMER, "if_childless", *_VALIDITY_COLUMNS),
            grant_periods,
            join_keys,
        )
        return clip_periods(matched, "_from", "_to").drop("beneficiary", "territory")


class DatedMaterials:
    """Point-in-time lookups for agreement conditions and material eligibility."""

    def __init__(self, extracts: Extracts, organization: str = HOME_ORGANIZATION):
        self._extracts = extracts
        self._organization = organization

    def between(self, start_date: str, end_date: str) -> "DatedMaterials":
        """Return a copy pruned to the inclusive date range, with identical results in that range."""
        filtered = _filter_valid_between(
            self._extracts, start_date, end_date, "agreement_conditions"
        )
        return DatedMaterials(filtered, self._organization)

    def coverage_periods(self, lookup_keys: DataFrame) -> DataFrame:
        """Return the condition validity periods for each requested (agreement, material) pair."""
        join_keys = [AGREEMENT, *MATCH_KEY]
        periods = self._conditions().select(*join_keys, *_VALIDITY_COLUMNS).distinct()
        matched = self._with_match_keys(lookup_keys, AGREEMENT).join(periods, join_keys)
        return matched.select(AGREEMENT, MATERIAL, *_VALIDITY_COLUMNS)

    def ever_offered(self, lookup_keys: DataFrame) -> DataFrame:
        """Return (material_matnr, sales_deal_knumaag) for agreements with a rate at any time."""
        attributes = self._extracts["materials"].select(*conditions.MATCH_ATTRIBUTES)
        materials = semi_join(attributes, lookup_keys, [MATERIAL])
        match_keys = self._rated.select(AGREEMENT, *MATCH_KEY).distinct()
        return (
            conditions.match_materials(match_keys, materials)
            .select(MATERIAL, AGREEMENT)
            .distinct()
        )

    def agreed_prices(self, lookup_keys: DataFrame) -> DataFrame:
        """Return `lowest_price` as `agreed` for each agreement, material and date with a price."""
        join_keys = [AGREEMENT, *MATCH_KEY]
        pair_keys = [AGREEMENT, MATERIAL]
        matched = fan_out_join(
            self._likely_match_keys(lookup_keys), self._rated, join_keys
        )
        terms = stored(
            point_in_time_join(lookup_keys, matched.drop(*MATCH_KEY), pair_keys, DAY)
            .withColumn("test_date", pricing.pricing_day(col(DAY)))
            .drop(*_VALIDITY_COLUMNS)
            .distinct()
        )
        flat_rates = terms.filter("percentage IS NULL").withColumnRenamed(
            RATE, "net_rate"
        )
        discounted = self._off_list_prices(
            terms.filter("percentage IS NOT NULL").drop(RATE, UNIT)
        )
        return (
            union_all(
                df.select(*pair_keys, DAY, "net_rate", UNIT)
                for df in (flat_rates, discounted)
            )
            .filter(is_valid_price("net_rate", UNIT))
            .groupBy(*pair_keys, DAY)
            .agg(lowest_price("net_rate", UNIT).alias("agreed"))
        )

    def _conditions(self) -> DataFrame:
        all_conditions = self._extracts["agreement_conditions"]
        eligible = conditions.filter_eligible_conditions(
            all_conditions, self._organization
        )
        return conditions.keyed_conditions(eligible, self._extracts["agreement_scopes"])

    @cached_property
    def _rated(self) -> DataFrame:
        rates = self._extracts["condition_rates"]
        rated = pricing.rated_conditions(self._conditions(), rates, NO_DATE)
        value_cols = (
            *_VALIDITY_COLUMNS,
            PRICE_LIST,
            PRICING_DATE,
            RATE,
            UNIT,
            "percentage",
        )
        # Include the record column so that deduplication reuses the join's partitioning.
        return stored(
            rated.select(RECORD, AGREEMENT, *MATCH_KEY, *value_cols)
            .distinct()
            .drop(RECORD)
        )

    def _with_match_keys(self, lookup_keys: DataFrame, *extra_cols: str) -> DataFrame:
        material_ids = lookup_keys.select(*extra_cols, MATERIAL).distinct()
        materials = material_ids.join(self._extracts["materials"], MATERIAL)
        return conditions.explode_material_match_keys(materials, *extra_cols).select(
            *extra_cols, MATERIAL, *MATCH_KEY
        )

    def _likely_match_keys(self, lookup_keys: DataFrame) -> DataFrame:
        """Return each agreement's material match keys that have a rate, with some false positives."""
        pairs = lookup_keys.select(AGREEMENT, MATERIAL).distinct()
        sketched = with_sketch(pairs, self._rated, [AGREEMENT], MATCH_KEY)
        materials = sketched.join(self._extracts["materials"], MATERIAL)
        match_keys = conditions.explode_material_match_keys(
            materials, *sketched.drop(MATERIAL).columns
        )
        return filter_by_sketch(match_keys, MATCH_KEY).select(
            AGREEMENT, MATERIAL, *MATCH_KEY
        )

    def _off_list_prices(self, terms: DataFrame) -> DataFrame:
        """Apply percentage discounts to each matching list price, adding `net_rate` and the unit.

        Archived prices apply to terms with a frozen pricing date. They also apply to a floating
        term if any term for the same material and price list is frozen to that date, because the
        nightly job resolves both together.
        """
        join_keys = list(pricing.PRICE_KEY)
        required_keys = terms.select(*join_keys, lit(True).alias("frozen")).distinct()
        records = pricing.resolve_list_prices(
            required_keys, self._extracts["price_records"]
        ).distinct()
        list_prices = pricing.list_prices(records, self._extracts["condition_rates"])
        prices = stored(list_prices.select(*join_keys, "r_source", RATE, UNIT))
        is_archived = col("r_source") == pricing.ARCHIVE_SOURCE
        active_frozen_terms = self._rated.filter(
            col("percentage").isNotNull() & in_force(col(PRICING_DATE))
        ).withColumnRenamed(PRICING_DATE, "test_date")
        candidates = semi_join(
            prices.filter(is_archived), active_frozen_terms, [PRICE_LIST, "test_date"]
        )
        match_keys = self._with_match_keys(candidates, PRICE_LIST, "test_date")
        frozen_keys = semi_join(
            match_keys, active_frozen_terms, [*MATCH_KEY, PRICE_LIST, "test_date"]
        )
        frozen_keys = frozen_keys.selectExpr(*join_keys, "true AS opened").distinct()
        price_dfs = [
            prices.filter(~is_archived),
            join_aggregate(prices.filter(is_archived), frozen_keys, join_keys, "left"),
        ]
        can_use_archive = col("opened") | (col(PRICING_DATE) != NO_DATE)
        return (
            fan_out_join(terms, union_all(price_dfs), join_keys)
            .filter(can_use_archive | ~is_archived)
            .withColumn("net_rate", expr(f"{RATE} * (1 - percentage)"))
        )


def _filter_valid_between(
    extracts: Extracts, start_date: str, end_date: str, *names: str
) -> Extracts:
    overlaps = (col(VALID_FROM) <= end_date) & (col(VALID_TO) >= start_date)
    return extracts.replacing(
        **{name: extracts[name].filter(overlaps) for name in names}
    )


def _get_ancestor_route_keys(links: DataFrame) -> DataFrame:
    """Return each customer's ancestor route keys with the validity period of the path."""
    paths = links.filter(col(PARENT) == "").selectExpr(
        f"{CUSTOMER} AS node_1", *_VALIDITY_COLUMNS
    )
    level_dfs = []
    for level in LEVELS[1:]:
        edges = links.selectExpr(
            f"{PARENT} AS node_{level - 1}",
            f"{CUSTOMER} AS node_{level}",
            f"{VALID_FROM} AS _from",
            f"{VALID_TO} AS _to",
        )
        paths = clip_periods(paths.join(edges, f"node_{level - 1}"), "_from", "_to")
        is_max_depth = level == LEVELS[-1]
        end_node = (
            last_non_empty(*(f"node_{depth}" for depth in LEVELS))
            if is_max_depth
            else col(f"node_{level}")
        )
        granting_cols = [
            f"node_{depth}" for depth in customers.GRANTING_LEVELS if depth <= level
        ]
        level_dfs.append(
            paths.select(
                end_node.alias(CUSTOMER),
                explode(array(*granting_cols)).alias("beneficiary"),
                lit(not is_max_depth).alias("if_childless"),
                *_VALIDITY_COLUMNS,
            )
        )
    return union_all(level_dfs).withColumns(
        {ELIGIBILITY_TYPE: lit(HIERARCHY), "territory": lit("")}
    )
