"""Nightly table definitions and their dependencies on the extracts and on each other."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from hashlib import sha256
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from pricepact.columns import MATERIAL
from pricepact.functions.dates import checked_day, in_force
from pricepact.operators.joins import sort_by_keys
from pricepact.plans.nightly import (
    conditions,
    customers,
    descriptions,
    hierarchy,
    invoices,
    pricing,
    stock,
)
from pricepact.plans.nightly.dated import DatedCustomers, DatedMaterials
from pricepact.rules import HOME_ORGANIZATION, RUN_DAY
from pricepact.session import run_concurrently
from pricepact.sources.catalog import rebuild_managed_table
from pricepact.sources.csv_files import with_text_files
from pricepact.sources.extracts import Extracts
from pricepact.sources.publishing import NotPublished, TableStore
from pricepact.sources.scratch import new_scratch_path, stored

_log = logging.getLogger(__name__)


class Tables(Protocol):
    """Interface for reading nightly tables by name; see `LiveTables` and `NightlyTables`."""

    spark: SparkSession

    def read(self, name: str) -> DataFrame: ...


class LiveTables:
    """Reader for an organization's last successfully published tables, regardless of run day."""

    def __init__(self, store: TableStore, organization: str = HOME_ORGANIZATION):
        self.spark = store.spark
        self._store = store
        self._organization = organization

    def read(self, name: str) -> DataFrame:
        self._run_day(name)
        return self._store.read(name)

    def check(self, *names: str) -> None:
        """Raise `NotPublished` if any table is missing, and warn if run days differ."""
        run_days = {name: self._run_day(name) for name in names}
        if len(set(run_days.values())) > 1:
            _log.warning("answering from tables of different run days: %s", run_days)
        else:
            _log.info("answering from %s", run_days)

    def _run_day(self, name: str) -> str:
        version = self._store.live(name)
        if version is None or version.tags.get("organization") != self._organization:
            location = f"for organization {self._organization} in {self._store.root}"
            raise NotPublished(f"table {name} has not been published {location}")
        return version.label


@dataclass(frozen=True)
class NightlyTables:
    """The nightly tables for one run day, each built by the method of the same name.

    `read` loads a table from `store` if it is published for this run day, organization and hash of
    input overrides (`inputs`), and builds it otherwise. If `catalog_table` is set, the invoice
    extract is materialized in that managed table.
    """

    extracts: Extracts
    run_day: str = RUN_DAY
    organization: str = HOME_ORGANIZATION
    inputs: str = ""
    store: TableStore | None = None
    catalog_table: str | None = None

    @property
    def spark(self) -> SparkSession:
        return self.extracts.spark

    @property
    def tags(self) -> dict[str, str]:
        """Metadata recorded with a published version, in addition to its run day."""
        return {"organization": self.organization, "inputs": self.inputs}

    def on(self, run_day: str) -> "NightlyTables":
        """Return the same tables as of another run day."""
        return replace(self, run_day=checked_day(run_day), catalog_table=None)

    def over_time(self) -> tuple[DatedCustomers, DatedMaterials]:
        """Return builders for customer and material eligibility across multiple dates."""
        args = (self.extracts, self.organization)
        return DatedCustomers(*args), DatedMaterials(*args)

    def for_materials(
        self, material_filter: Callable[[DataFrame], DataFrame]
    ) -> "NightlyTables":
        """Return a copy for reading that applies `material_filter` when it has to build a table."""
        # Aggregating invoice lines by material is cheaper than filtering them row by row.
        extract_names = ("materials", "price_records")
        filtered_dfs = {
            name: material_filter(self.extracts[name]) for name in extract_names
        }
        return replace(
            self, extracts=self.extracts.replacing(**filtered_dfs), catalog_table=None
        )

    def is_published(self, name: str) -> bool:
        """Return whether the table's live version matches this run day and these tags."""
        version = self.store.live(name) if self.store else None
        return version is not None and (version.label, version.tags) == (
            self.run_day,
            self.tags,
        )

    def read(self, name: str) -> DataFrame:
        """Read the table if it is published for this run; otherwise build it."""
        return self.store.read(name) if self.is_published(name) else self.build(name)

    def build(self, name: str) -> DataFrame:
        """Build the table from the extracts and its upstream tables."""
        return getattr(self, name)()

    def build_sorted(self, name: str, sort_keys: Sequence[str]) -> DataFrame:
        """Build the table sorted by `sort_keys`; the largest table reuses its last join's order."""
        if (name, *sort_keys) == ("material_eligibility", MATERIAL):
            return self.material_eligibility(by_material=True)
        return sort_by_keys(self.build(name), sort_keys)

    def hierarchy_edges(self) -> DataFrame:
        links_df = self.extracts["hierarchy_links"]
        return hierarchy.get_active_edges(links_df, self.run_day, self.organization)

    def pricing_hierarchy(self) -> DataFrame:
        return hierarchy.flatten(
            self.read("hierarchy_edges"), self.extracts["customer_accounts"]
        )

    def customer_master(self) -> DataFrame:
        accounts_df = self.extracts["customer_accounts"]
        texts_df = self.extracts["code_texts"]
        return customers.customer_master(accounts_df, texts_df, self.organization)

    def agreement_headers(self) -> DataFrame:
        return customers.agreement_headers(self._scopes_in_force(), self.organization)

    def customer_eligibility(self, master_df: DataFrame | None = None) -> DataFrame:
        """Build customer eligibility; `master_df` is date-independent, so runs can share it."""
        input_dfs = run_concurrently(
            self.spark,
            lambda: stored(self.customer_master()) if master_df is None else master_df,
            lambda: self.read("pricing_hierarchy"),
            lambda: stored(
                customers.build_grants(self._scopes_in_force(), self.organization)
            ),
        )
        return customers.customer_eligibility(*input_dfs)

    def active_conditions(self) -> DataFrame:
        conditions_df = self.extracts["agreement_conditions"]
        return conditions.active_conditions(
            conditions_df, self.run_day, self.organization
        )

    def keyed_conditions(self) -> DataFrame:
        scopes_df = self.extracts["agreement_scopes"]
        return conditions.keyed_conditions(self.active_conditions(), scopes_df)

    def rated_conditions(self) -> DataFrame:
        rates_df = self.extracts["condition_rates"]
        return pricing.rated_conditions(self.keyed_conditions(), rates_df, self.run_day)

    def list_price_records(self, rated_df: DataFrame) -> DataFrame:
        price_keys_df = pricing.get_required_price_keys(
            rated_df, self.extracts["materials"]
        )
        return pricing.resolve_list_prices(
            price_keys_df, self.extracts["price_records"]
        )

    def list_prices(self, rated_df: DataFrame) -> DataFrame:
        return pricing.list_prices(
            self.list_price_records(rated_df), self.extracts["condition_rates"]
        )

    def material_eligibility(self, by_material: bool = False) -> DataFrame:
        agreements_df = self.extracts["agreements"]
        texts_df = self.extracts["code_texts"]
        enriched_df = stored(
            pricing.with_texts(self.rated_conditions(), agreements_df, texts_df)
        )
        materials_df = self.extracts["materials"]
        prices_df = self.list_prices(enriched_df)
        return pricing.material_eligibility(
            enriched_df, materials_df, prices_df, by_material
        )

    def stock_cost(self) -> DataFrame:
        return stock.stock_cost(
            self.extracts["stock_valuations"], self.extracts["materials"]
        )

    def invoice_extract(self) -> DataFrame:
        df = invoices.invoice_extract(self.extracts["invoice_lines"])
        return (
            rebuild_managed_table(df, self.catalog_table) if self.catalog_table else df
        )

    def current_invoice_lines(self) -> DataFrame:
        return invoices.get_latest_lines(self.extracts["invoice_lines"])

    def material_attributes(self) -> DataFrame:
        top_items_df = invoices.compute_top_items(self.read("invoice_extract"))
        materials_df = self.extracts["materials"]
        texts_df = self.extracts["code_texts"]
        return descriptions.material_attributes(materials_df, top_items_df, texts_df)

    def material_costs(self) -> DataFrame:
        records_df = self.extracts["price_records"]
        rates_df = self.extracts["condition_rates"]
        return descriptions.material_costs(records_df, rates_df, self.run_day)

    def material_descriptions(self) -> DataFrame:
        attributes_df, costs_df = run_concurrently(
            self.spark, self.material_attributes, lambda: stored(self.material_costs())
        )
        return descriptions.material_descriptions(attributes_df, costs_df)

    def _scopes_in_force(self) -> DataFrame:
        return self.extracts["agreement_scopes"].filter(in_force(self.run_day))


def open_tables(
    spark: SparkSession,
    data_dir: str,
    run_day: str = RUN_DAY,
    published_dir: str | None = None,
    organization: str = HOME_ORGANIZATION,
    text_files: Mapping[str, str] | None = None,
    conditions_dir: str | None = None,
) -> NightlyTables:
    """Return the nightly tables for the extracts in `data_dir`, reusing any in `published_dir`.

    `text_files` maps code types, such as 'customer_market' and 'customer_submarket', to
    headerless CSV files of code and description that override those code texts. `conditions_dir`
    holds the nine separate condition tables, for ERP exports that do not union them.
    """
    extracts = Extracts(spark, data_dir)
    if text_files:
        texts_df = with_text_files(extracts["code_texts"], text_files)
        extracts = extracts.replacing(code_texts=texts_df)
    if conditions_dir:
        conditions_df = conditions.read_sources(spark, conditions_dir)
        extracts = extracts.replacing(agreement_conditions=conditions_df)
    store = TableStore(spark, published_dir) if published_dir else None
    overrides = repr((sorted((text_files or {}).items()), conditions_dir or None))
    overrides_hash = sha256(overrides.encode()).hexdigest()[:12]
    return NightlyTables(
        extracts, checked_day(run_day), organization, overrides_hash, store
    )


def create_publisher(
    spark: SparkSession,
    data_dir: str,
    run_day: str = RUN_DAY,
    output_dir: str | None = None,
    catalog_table: str | None = None,
    view_database: str | None = None,
    **options,
) -> NightlyTables:
    """Like `open_tables`, but configured to publish to `output_dir` (default: a scratch directory).

    `catalog_table` is the managed table for the invoice extract. If `view_database` is set, a view
    is created there for each published table.
    """
    tables = open_tables(spark, data_dir, run_day, **options)
    store = TableStore(
        spark, output_dir or new_scratch_path(spark, "published"), view_database
    )
    return replace(tables, store=store, catalog_table=catalog_table)
