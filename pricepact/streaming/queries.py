"""Streaming entry points, each taking a Spark session and the extracts folder.

By default, each processes all available data and returns its table. The options are `output_dir`,
which holds the checkpoint and output tables and defaults to a scratch folder; `files_per_batch` and
`every` (see `StreamJob`); and any option accepted by `open_tables`.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from pricepact.plans.nightly.refresh import refresh
from pricepact.plans.nightly.tables import LiveTables
from pricepact.sources.publishing import TableStore
from pricepact.streaming import invoices, requests
from pricepact.streaming.runner import open_stream


def stream_top_item(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Incrementally update each material's top-item code from the invoice stream.

    This avoids a full scan of the invoices every night.
    """
    job, _ = open_stream(spark, data_dir, **options)
    return invoices.maintain_top_items(job)


def stream_invoice_totals(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Update each billing document's totals as new and corrected lines arrive.

    Each line uses the version with the highest delivery ID, even if versions arrive out of order.
    """
    job, _ = open_stream(spark, data_dir, **options)
    return invoices.maintain_document_totals(job)


def stream_load_monitor(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Monitor the delta load for late deliveries and missing or invalid dates, by day and plant.

    Sales figures are incomplete while deliveries lag. Duplicate deliveries are counted once.
    """
    job, _ = open_stream(spark, data_dir, **options)
    return invoices.load_monitor(job)


def stream_lapsed_agreement_alerts(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Emit one alert per delivery that references an agreement not valid on its invoice date.

    The line can then be corrected before the supplier rejects its claim.
    """
    job, tables = open_stream(spark, data_dir, **options)
    return invoices.lapsed_agreement_alerts(job, tables.organization)


def stream_quote_requests(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Process quote requests as they arrive, using `published_dir` or freshly published tables.

    This avoids job startup latency. Matches and rejections are written to separate tables.
    """
    job, tables = open_stream(spark, data_dir, **options)
    if tables.store is None:
        tables = replace(tables, store=TableStore(spark, job.path("published")))
        # Skip sorting: micro-batches join to these tables and do no point lookups.
        refresh(tables, requests.MATCHING_TABLES, sort=False)
    return requests.process_requests(job, LiveTables(tables.store, tables.organization))


def stream_material_demand(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find materials that appear in multiple quote requests within a week.

    These materials are candidates for a supplier agreement.
    """
    job, _ = open_stream(spark, data_dir, **options)
    return requests.material_demand(job)


def stream_quote_conversion(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Track which quoted materials each request's customers later purchased.

    This measures quote conversion. A sale counts if it is loaded within two weeks of the request.
    """
    return requests.quote_conversion(*open_stream(spark, data_dir, **options))
