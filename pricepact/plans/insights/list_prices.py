"""List price history, validity gaps and overlaps, and price realization on invoices."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    datediff,
    expr,
    lag,
    lead,
    substring,
    unix_date,
    when,
    xxhash64,
)

from pricepact.columns import (
    INVOICE_DATE,
    MATERIAL,
    NET_VALUE,
    PLANT,
    PRICE_LIST,
    QUANTITY,
    RATE,
    RECORD,
    UNIT,
    VALID_FROM,
    VALID_TO,
)
from pricepact.functions.dates import format_erp_date, in_force, parse_date
from pricepact.functions.prices import is_valid_price, price_per_piece
from pricepact.operators.joins import join_aggregate
from pricepact.operators.periods import count_active_records
from pricepact.plans.nightly.pricing import (
    MAIN_LIST,
    OTHER_SOURCE,
    STANDARD_SOURCE,
    filter_list_rates,
)
from pricepact.sources.scratch import materialize_concurrently

_PRICE_SERIES_KEY = ("source", MATERIAL, PRICE_LIST, "vendor_lifnr")


def find_validity_conflicts(price_records: DataFrame) -> DataFrame:
    """Find maximal date ranges in which a price series has no active record, or more than one."""
    # Zero-padded numbers are slow to sort, so use a hash of the series as the leading key.
    series_keys = ("_hash", *_PRICE_SERIES_KEY)
    periods = price_records.select(
        xxhash64(*_PRICE_SERIES_KEY).alias("_hash"),
        *_PRICE_SERIES_KEY,
        RECORD,
        unix_date(parse_date(VALID_FROM)).alias("first"),
        unix_date(parse_date(VALID_TO)).alias("last"),
    ).filter(col(MATERIAL).isNotNull() & expr("first <= last"))
    conflict_type = when(col("records") == 0, "gap").when(col("records") > 1, "overlap")
    day_window = Window.partitionBy(*series_keys).orderBy("day")
    return (
        count_active_records(periods, series_keys, RECORD)
        .withColumn("finding", conflict_type)
        .withColumn("before", lag("finding").over(day_window))
        .filter("finding IS DISTINCT FROM before")
        .withColumn("next_day", lead("day").over(day_window))
        .dropna(subset=["finding", "next_day"])
        .select(
            *_PRICE_SERIES_KEY,
            format_erp_date(date_from_unix_date("day")).alias("first_day"),
            format_erp_date(date_from_unix_date(col("next_day") - 1)).alias("last_day"),
            "finding",
            expr("next_day - day AS day_count"),
        )
    )


def build_price_history(price_records: DataFrame, rates: DataFrame) -> DataFrame:
    """Return each material's unit list prices by start date, with the change from the prior price.

    Each window partition has at most one row per calendar day, regardless of the record count.
    """
    records = (
        price_records.filter(col("source").isin(STANDARD_SOURCE, OTHER_SOURCE))
        .withColumn("start", parse_date(VALID_FROM))
        .dropna(subset=[MATERIAL, PRICE_LIST, "start"])
    )
    history_window = Window.partitionBy(MATERIAL, PRICE_LIST).orderBy("start")
    return (
        _get_min_unit_prices(records, rates, MATERIAL, PRICE_LIST, VALID_FROM, "start")
        .withColumn("previous_price", lag("piece_price").over(history_window))
        .withColumn(
            "days_since_previous", datediff("start", lag("start").over(history_window))
        )
        .withColumn("price_ratio", col("piece_price") / col("previous_price"))
        .drop("start")
    )


def compute_price_realization(
    lines: DataFrame, price_records: DataFrame, rates: DataFrame
) -> DataFrame:
    """Compare invoiced value with list value as of the invoice date, by month and plant.

    If periods overlap, the latest start date applies. Prices are looked up once per material and
    day.
    """
    sales = lines.filter((col(QUANTITY) > 0) & parse_date(INVOICE_DATE).isNotNull())
    on_main_list = (col("source") == STANDARD_SOURCE) & (col(PRICE_LIST) == MAIN_LIST)
    records = price_records.filter(on_main_list)
    valid_sales, periods = materialize_concurrently(
        sales.select(MATERIAL, INVOICE_DATE, PLANT, QUANTITY, NET_VALUE).dropna(
            subset=[NET_VALUE]
        ),
        _get_min_unit_prices(records, rates, MATERIAL, VALID_FROM, VALID_TO),
    )
    prices = _lookup_prices_as_of(
        valid_sales.select(MATERIAL, INVOICE_DATE).distinct(), periods
    )
    priced_value = when(col("price").isNotNull(), col(NET_VALUE))
    return (
        join_aggregate(valid_sales, prices, [MATERIAL, INVOICE_DATE], "left")
        .groupBy(substring(INVOICE_DATE, 1, 6).alias("month"), PLANT)
        .agg(
            count("*").alias("line_count"),
            count("price").alias("priced_count"),
            F.sum(priced_value).alias("net_value"),
            F.sum(col(QUANTITY) * col("price")).alias("list_value"),
        )
    )


def _lookup_prices_as_of(material_dates: DataFrame, periods: DataFrame) -> DataFrame:
    """Return the lowest `price` of the latest-starting active periods per material and date.

    Dates are joined to distinct start dates only, so the number of calendar days bounds the
    fan-out per material.
    """
    period_starts = periods.groupBy(MATERIAL, VALID_FROM).agg(
        F.max(VALID_TO).alias(VALID_TO)
    )
    return (
        join_aggregate(material_dates, period_starts, [MATERIAL])
        .filter(in_force(col(INVOICE_DATE)))
        .groupBy(MATERIAL, INVOICE_DATE)
        .agg(F.max(VALID_FROM).alias(VALID_FROM))
        .join(periods, [MATERIAL, VALID_FROM])
        .filter(col(INVOICE_DATE) <= col(VALID_TO))
        .groupBy(MATERIAL, INVOICE_DATE)
        .agg(F.min("piece_price").alias("price"))
    )


def _get_min_unit_prices(records: DataFrame, rates: DataFrame, *keys: str) -> DataFrame:
    min_price = F.min("piece_price").alias("piece_price")
    record_prices = (
        filter_list_rates(rates)
        .filter(is_valid_price(RATE, UNIT))
        .withColumn("piece_price", price_per_piece(RATE, UNIT))
        .groupBy(RECORD)
        .agg(min_price)
    )
    return (
        join_aggregate(records, record_prices, [RECORD]).groupBy(*keys).agg(min_price)
    )
