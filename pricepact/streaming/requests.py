"""Streaming jobs for quote requests.

Each job runs its streaming query and returns the resulting table.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_distinct,
    explode,
    struct,
    transform,
    unix_micros,
    window,
)

from pricepact.columns import (
    CUSTOMER,
    DELIVERY,
    INVOICE_DATE,
    MATERIAL,
    PROJECT,
    QUANTITY,
)
from pricepact.functions.codes import zero_pad
from pricepact.functions.dates import format_erp_date, to_utc_date
from pricepact.operators.joins import triangle_join, union_all
from pricepact.plans.nightly.tables import LiveTables, Tables
from pricepact.plans.quotes.matching import MATCH_SCHEMA, find_matches
from pricepact.plans.quotes.requests import BY_ATTRIBUTES, OK, Requests, validate
from pricepact.plans.quotes.statistics import count_matches
from pricepact.rules import MATERIAL_WIDTH
from pricepact.session import run_concurrently
from pricepact.sources.scratch import stored
from pricepact.streaming.runner import StreamJob
from pricepact.streaming.tables import (
    AppendTable,
    HistoryTable,
    UpsertTable,
    collect_distinct_days,
)

DEMAND_WINDOW_DAYS = 7
CONVERSION_DAYS = 14
MATCHING_TABLES = ("hierarchy_edges", "customer_eligibility", "material_eligibility")

_STATUSES_SCHEMA = f"{PROJECT} string, status string"
_ANSWERS_SCHEMA = f"""
    {_STATUSES_SCHEMA}, match_count bigint, customer_count bigint, material_count bigint,
    agreement_count bigint"""
_DEMAND_SCHEMA = f"window_start date, {MATERIAL} string, request_count bigint"
_QUOTED_CUSTOMERS_SCHEMA = f"{PROJECT} string, {CUSTOMER} string"
_QUOTED_MATERIALS_SCHEMA = (
    f"{PROJECT} string, {MATERIAL} string, submitted_at timestamp"
)
_SALES_SCHEMA = f"""
    {DELIVERY} bigint, {CUSTOMER} string, {MATERIAL} string, {INVOICE_DATE} string,
    loaded_at timestamp"""
_CONVERSIONS_SCHEMA = (
    f"{PROJECT} string, {CUSTOMER} string, {MATERIAL} string, {DELIVERY} bigint"
)


def process_requests(job: StreamJob, tables: LiveTables) -> DataFrame:
    """Process each request once, using the table versions that are live when its micro-batch runs.

    Writes the `matches` and `rejected` tables and returns the match counts for every request.
    """
    spark = job.extracts.spark
    matches = AppendTable(spark, job.path("matches"), MATCH_SCHEMA)
    rejected = AppendTable(spark, job.path("rejected"), _STATUSES_SCHEMA)
    answers = AppendTable(spark, job.path("answers"), _ANSWERS_SCHEMA)

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        tables.check(*MATCHING_TABLES)
        requests = Requests.from_table(stored(batch_df))
        batch_matches = find_matches(requests, tables)
        run_concurrently(
            spark,
            lambda: matches.write(batch_id, batch_matches.listing()),
            lambda: rejected.write(
                batch_id, requests.rejected().select(PROJECT, "status")
            ),
            lambda: answers.write(batch_id, count_matches(batch_matches)),
        )

    job.run(job.source("quote_requests"), process_batch)
    return answers.read()


def material_demand(job: StreamJob, min_requests: int = 2) -> DataFrame:
    """Track materials with at least `min_requests` requests in a one-week window sliding daily."""
    table = UpsertTable(
        job.extracts.spark,
        job.path("demand"),
        _DEMAND_SCHEMA,
        ["window_start", MATERIAL],
    )
    lines = F.filter("material_file", lambda line: line != "")
    material_ids = array_distinct(
        transform(lines, lambda line: zero_pad(line, MATERIAL_WIDTH))
    )
    demand_df = (
        validate(job.source("quote_requests"))
        .filter(col("status") == OK)
        .select("submitted_at", explode(material_ids).alias(MATERIAL))
        .groupBy(
            window("submitted_at", f"{DEMAND_WINDOW_DAYS} days", "1 day"), MATERIAL
        )
        .agg(count("*").alias("request_count"))
        .filter(col("request_count") >= min_requests)
        .select(
            to_utc_date("window.start").alias("window_start"), MATERIAL, "request_count"
        )
    )
    job.run(demand_df, table.upsert)
    return table.read()


def quote_conversion(job: StreamJob, tables: Tables) -> DataFrame:
    """Track which quoted materials each request's customers purchased within two weeks.

    Either side may arrive first or arbitrarily late, so a stream-stream join would keep all rows in
    state, with a hot customer's rows skewed into one partition. Instead, both sides are persisted in
    tables by day. Each micro-batch joins its new requests to sales from the following two weeks, and
    its new sales to earlier batches' requests from the preceding two weeks.
    """
    spark = job.extracts.spark
    customers = HistoryTable(
        spark, job.path("quoted_customers"), _QUOTED_CUSTOMERS_SCHEMA
    )
    materials = HistoryTable(
        spark, job.path("quoted_materials"), _QUOTED_MATERIALS_SCHEMA
    )
    sales = HistoryTable(spark, job.path("sales"), _SALES_SCHEMA)
    conversions = AppendTable(spark, job.path("conversions"), _CONVERSIONS_SCHEMA)
    sale_struct = struct(DELIVERY, CUSTOMER, MATERIAL, INVOICE_DATE, "loaded_at")
    events_df = union_all(
        [
            job.source("quote_requests").select(struct("*").alias("request")),
            job.source("invoice_lines")
            .filter(col(QUANTITY) > 0)
            .select(sale_struct.alias("sale")),
        ]
    )

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        batch_df = stored(batch_df)
        requests = Requests.from_table(
            batch_df.filter("request IS NOT NULL").select("request.*")
        )
        list_requests_df = requests.accepted().filter(col("mode") != BY_ATTRIBUTES)
        request_dates_df = list_requests_df.select(
            PROJECT, "submitted_at", to_utc_date("submitted_at").alias("day")
        )
        customers_df = (
            requests.customers(tables.read("hierarchy_edges"))
            .distinct()
            .join(request_dates_df, PROJECT)
        )
        sales_df = batch_df.filter("sale IS NOT NULL").select("sale.*")
        new_customers_df, new_materials_df, new_sales_df = run_concurrently(
            spark,
            lambda: customers.write(batch_id, customers_df.drop("submitted_at")),
            lambda: materials.write(
                batch_id,
                requests.materials().distinct().join(request_dates_df, PROJECT),
            ),
            lambda: sales.write(
                batch_id, sales_df.withColumn("day", to_utc_date("loaded_at"))
            ),
        )
        candidate_sales_df = sales.read(
            _get_conversion_window_days(new_materials_df, direction=1)
        )
        conversion_dfs = [
            match_sales_to_quotes(
                new_customers_df, new_materials_df, candidate_sales_df
            )
        ]
        if batch_id > 0:
            lookback_days = _get_conversion_window_days(new_sales_df, direction=-1)
            prior_quote_dfs = (
                table.read(lookback_days, before=batch_id)
                for table in (customers, materials)
            )
            conversion_dfs.append(match_sales_to_quotes(*prior_quote_dfs, new_sales_df))
        conversions.write(batch_id, union_all(conversion_dfs))

    job.run(events_df, process_batch)
    return (
        conversions.read()
        .groupBy(PROJECT, CUSTOMER, MATERIAL)
        .agg(
            F.min(DELIVERY).alias("first_delivery_id"),
            count_distinct(DELIVERY).alias("delivery_count"),
        )
    )


def match_sales_to_quotes(
    customers_df: DataFrame, materials_df: DataFrame, sales_df: DataFrame
) -> DataFrame:
    """Return sales of a quoted material to a quoted customer in the two weeks after the request."""
    window_micros = CONVERSION_DAYS * 86_400_000_000
    submitted_micros = unix_micros("submitted_at")
    loaded_micros = unix_micros("loaded_at")
    join_inputs = (df.drop("day") for df in (sales_df, materials_df, customers_df))
    return (
        triangle_join(*join_inputs, (CUSTOMER, MATERIAL, PROJECT))
        .filter(
            (submitted_micros <= loaded_micros)
            & (loaded_micros < submitted_micros + window_micros)
        )
        .filter(col(INVOICE_DATE) >= format_erp_date(to_utc_date("submitted_at")))
        .select(PROJECT, CUSTOMER, MATERIAL, DELIVERY)
    )


def _get_conversion_window_days(df: DataFrame, direction: int) -> set[date]:
    offsets = [timedelta(direction * days) for days in range(CONVERSION_DAYS + 1)]
    return {day + offset for day in collect_distinct_days(df) for offset in offsets}
