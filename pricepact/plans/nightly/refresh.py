"""The nightly refresh: build and publish the tables for one run day."""

import logging
from collections.abc import Collection
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, lit

from pricepact.columns import CUSTOMER, MATERIAL, PARENT, ELIGIBILITY_TYPE
from pricepact.operators.joins import union_all
from pricepact.plans.nightly.tables import NightlyTables
from pricepact.session import run_concurrently
from pricepact.sources.publishing import TableStore
from pricepact.sources.scratch import temporary_steps

_log = logging.getLogger(__name__)


class Job(NamedTuple):
    """A nightly job, its output table, and the key column used for distinct counts."""

    name: str
    table: str
    key: str


# Each job in a chain reads the previous job's output; the chains are independent of each other.
CHAINS = (
    (
        Job("hierarchy_edges", "hierarchy_edges", CUSTOMER),
        Job("pricing_hierarchy_build", "pricing_hierarchy", CUSTOMER),
        Job("customer_eligibility_build", "customer_eligibility", CUSTOMER),
    ),
    (Job("material_eligibility_build", "material_eligibility", MATERIAL),),
    (Job("stock_cost_build", "stock_cost", MATERIAL),),
    (
        Job("invoice_extract_build", "invoice_extract", MATERIAL),
        Job("material_descriptions_build", "material_descriptions", MATERIAL),
    ),
)
JOBS = tuple(job for chain in CHAINS for job in chain)
TABLES = tuple(job.table for job in JOBS)

# Tables queried by requests are sorted by these keys so that lookups can skip most files.
LOOKUP_KEYS = {
    "hierarchy_edges": (PARENT,),
    "customer_eligibility": (ELIGIBILITY_TYPE, CUSTOMER),
    "material_eligibility": (MATERIAL,),
    "stock_cost": (MATERIAL,),
    "material_descriptions": (MATERIAL,),
}


def refresh(
    tables: NightlyTables,
    names: Collection[str] = TABLES,
    rebuild: bool = False,
    sort: bool = True,
) -> None:
    """Publish the named tables to `tables.store` in dependency order.

    Already published tables are skipped unless `rebuild` is set, so a rerun resumes a partial
    refresh. A failed job leaves its table's previous version live and blocks its downstream jobs;
    the other chains run to completion before the error is raised. `sort` is unnecessary for
    tables that will only be read once in a full scan.
    """

    def run_chain(chain: tuple[Job, ...]) -> None:
        for name in (job.table for job in chain if job.table in names):
            if rebuild or not tables.is_published(name):
                _publish(tables, name, LOOKUP_KEYS.get(name, ()) if sort else ())
            else:
                _log.info("%s: already published for %s", name, tables.run_day)
                tables.store.update_view(name)

    run_concurrently(tables.spark, *(partial(run_chain, chain) for chain in CHAINS))


def _publish(tables: NightlyTables, name: str, sort_keys: tuple[str, ...]) -> None:
    try:
        with temporary_steps(tables.spark):
            df = (
                tables.build_sorted(name, sort_keys)
                if sort_keys
                else tables.build(name)
            )
            tables.store.publish(name, df, tables.run_day, tables.tags)
    except Exception:
        _log.exception("%s: failed for %s", name, tables.run_day)
        raise


def count_table_rows(store: TableStore) -> DataFrame:
    """Count the rows and the distinct customers or materials in each job's live table."""
    return union_all(
        store.read(job.table).agg(
            lit(job.name).alias("job"),
            count("*").alias("row_count"),
            count_distinct(job.key).alias("key_count"),
        )
        for job in JOBS
    )
