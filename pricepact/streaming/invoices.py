"""Streaming jobs for the invoice delta load, whose deliveries may be late, corrected or duplicated.

Each job runs its streaming query and returns the resulting table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, max_by, when

from pricepact.columns import (
    AGREEMENT,
    DELIVERY,
    DOCUMENT,
    INVOICE_DATE,
    ITEM,
    MATERIAL,
    NET_VALUE,
    ORGANIZATION,
    PLANT,
    VALID_FROM,
    VALID_TO,
)
from pricepact.functions.codes import null_if_empty, is_non_empty
from pricepact.functions.dates import parse_date, to_utc_date
from pricepact.functions.prices import MONEY_TYPE, money_sum
from pricepact.operators.joins import join_aggregate
from pricepact.operators.periods import with_validity_flag
from pricepact.plans.nightly.invoices import (
    LINE_KEY,
    TOP_ITEM_CODE,
    qualifies_for_top_item,
)
from pricepact.rules import BENEFICIARY_SCOPE, HOME_ORGANIZATION
from pricepact.sources.scratch import stored
from pricepact.streaming.runner import StreamJob
from pricepact.streaming.tables import HistoryTable, UpsertTable, collect_distinct_days

LATE_AFTER_DAYS = 3

_TOP_ITEMS_SCHEMA = f"{MATERIAL} string, top_item string, last_delivery_id bigint"
_LINES_SCHEMA = f"""
    {DOCUMENT} string, {ITEM} string, net_value decimal(15,2), cites boolean, corrected boolean"""
_TOTALS_SCHEMA = f"""
    {DOCUMENT} string, line_count bigint, corrected_count bigint, net_value {MONEY_TYPE},
    agreement_lines bigint"""
_LOADS_SCHEMA = f"""
    load_day date, {PLANT} string, delivery_count bigint, undated_count bigint, late_count bigint,
    max_delay_days int"""
_ALERTS_SCHEMA = f"""
    {DELIVERY} bigint, {DOCUMENT} string, {ITEM} string, {AGREEMENT} string, {INVOICE_DATE} string,
    reason string"""


def maintain_top_items(job: StreamJob) -> DataFrame:
    """Incrementally update each material's top-item code."""
    table = UpsertTable(
        job.extracts.spark, job.path("top_items"), _TOP_ITEMS_SCHEMA, [MATERIAL]
    )
    top_items_df = (
        job.source("invoice_lines")
        .filter(qualifies_for_top_item())
        .groupBy(MATERIAL)
        .agg(
            F.max(TOP_ITEM_CODE).alias("top_item"),
            F.max(DELIVERY).alias("last_delivery_id"),
        )
    )
    job.run(top_items_df, table.upsert)
    return table.read()


def maintain_document_totals(job: StreamJob) -> DataFrame:
    """Incrementally update each billing document's totals.

    State is keyed by invoice line, so no entry holds a whole document. Each micro-batch
    re-aggregates only the documents with changed lines.
    """
    spark = job.extracts.spark
    lines = UpsertTable(spark, job.path("lines"), _LINES_SCHEMA, LINE_KEY)
    totals = UpsertTable(spark, job.path("totals"), _TOTALS_SCHEMA, [DOCUMENT])
    latest_lines_df = (
        job.source("invoice_lines")
        .groupBy(*LINE_KEY)
        .agg(
            max_by(NET_VALUE, DELIVERY).alias("net_value"),
            max_by(null_if_empty(AGREEMENT).isNotNull(), DELIVERY).alias("cites"),
            (F.min(DELIVERY) < F.max(DELIVERY)).alias("corrected"),
        )
    )

    def upsert_totals(batch_id: int, batch_df: DataFrame) -> None:
        changed_documents_df = lines.upsert(batch_id, batch_df).select(DOCUMENT)
        document_lines_df = lines.read(matching=changed_documents_df)
        totals_df = document_lines_df.groupBy(DOCUMENT).agg(
            count("*").alias("line_count"),
            count_if("corrected").alias("corrected_count"),
            money_sum("net_value").alias("net_value"),
            count_if("cites").alias("agreement_lines"),
        )
        totals.upsert(batch_id, totals_df)

    job.run(latest_lines_df, upsert_totals)
    return totals.read()


def load_monitor(job: StreamJob) -> DataFrame:
    """Count total, late and undated deliveries per load day and plant."""
    table = UpsertTable(
        job.extracts.spark, job.path("loads"), _LOADS_SCHEMA, ["load_day", PLANT]
    )
    load_day = to_utc_date("loaded_at")
    delay_days = datediff(load_day, parse_date(INVOICE_DATE))
    metrics_df = (
        job.source("invoice_lines")
        .select(DELIVERY, PLANT, load_day.alias("load_day"), delay_days.alias("delay"))
        .dropDuplicates([DELIVERY])
        .groupBy("load_day", PLANT)
        .agg(
            count("*").alias("delivery_count"),
            count_if(col("delay").isNull()).alias("undated_count"),
            count_if(col("delay") > LATE_AFTER_DAYS).alias("late_count"),
            F.max("delay").alias("max_delay_days"),
        )
    )
    job.run(metrics_df, table.upsert)
    return table.read()


def lapsed_agreement_alerts(
    job: StreamJob, organization: str = HOME_ORGANIZATION
) -> DataFrame:
    """Emit one alert per delivery that references an agreement not valid on its invoice date.

    Alerts are deduplicated against existing alerts for the same load day, so the stream keeps no
    state for the many valid deliveries.
    """
    alerts = HistoryTable(job.extracts.spark, job.path("alerts"), _ALERTS_SCHEMA)
    agreement_lines_df = (
        job.source("invoice_lines")
        .filter(is_non_empty(AGREEMENT) & col(INVOICE_DATE).isNotNull())
        .select(
            DELIVERY,
            *LINE_KEY,
            AGREEMENT,
            INVOICE_DATE,
            to_utc_date("loaded_at").alias("day"),
        )
    )

    def write_alerts(batch_id: int, batch_df: DataFrame) -> None:
        scopes_df = job.extracts.latest("agreement_scopes")
        alerts_df = find_deliveries_outside_validity(
            batch_df, scopes_df, organization
        ).distinct()
        if batch_id > 0:
            alerts_df = stored(alerts_df)
            existing_df = alerts.read(collect_distinct_days(alerts_df), before=batch_id)
            # Materialize first, because the write may overwrite a folder that this join reads.
            alerts_df = stored(alerts_df.join(existing_df, DELIVERY, "left_anti"))
        alerts.write(batch_id, alerts_df)

    job.run(agreement_lines_df, write_alerts)
    return alerts.read().drop("day")


def find_deliveries_outside_validity(
    deliveries_df: DataFrame,
    scopes_df: DataFrame,
    organization: str = HOME_ORGANIZATION,
) -> DataFrame:
    """Return deliveries dated outside all validity periods of their agreement, with a `reason`."""
    is_header = (col("source") == BENEFICIARY_SCOPE) & (
        col(ORGANIZATION) == organization
    )
    periods_df = scopes_df.filter(is_header).dropna(subset=[VALID_FROM, VALID_TO])
    start_dates_df = periods_df.groupBy(AGREEMENT).agg(
        F.min(VALID_FROM).alias("first_day")
    )
    flagged_df = with_validity_flag(
        deliveries_df, periods_df, [AGREEMENT], INVOICE_DATE, "in_force"
    )
    reason = (
        when(col("first_day").isNull(), "unknown")
        .when(col(INVOICE_DATE) < col("first_day"), "early")
        .otherwise("lapsed")
    )
    invalid_df = join_aggregate(
        flagged_df.filter("NOT in_force"), start_dates_df, [AGREEMENT], "left"
    )
    return invalid_df.select(*deliveries_df.columns, reason.alias("reason"))
