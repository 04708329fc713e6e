"""Model entry points, each taking a Spark session and the extracts directory.

The predictive models train on part of the data and predict the rest, so their accuracy can be
evaluated from the output. Additional options are passed to `open_tables`.
"""

from pyspark.sql import DataFrame, SparkSession

from pricepact.functions.dates import quarter_start
from pricepact.plans.models import groups, prices, segments
from pricepact.plans.nightly.tables import open_tables


def learned_agreed_cost(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Estimate the agreed cost of each listed material, including those without an agreement.

    Provides a starting point for quotes. Material numbers ending in 0 or 5 are held out of training.
    """
    tables = open_tables(spark, data_dir, **options)
    offers = tables.read("material_eligibility")
    return prices.estimate_agreed_costs(
        tables.material_costs(), offers, tables.extracts["materials"]
    )


def learned_selling_price(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Predict the price per piece of this quarter's invoice lines from earlier lines.

    Provides selling price guidance for quotes.
    """
    tables = open_tables(spark, data_dir, **options)
    accounts = tables.extracts["customer_accounts"]
    materials = tables.extracts["materials"]
    return prices.predict_selling_prices(
        tables.current_invoice_lines(),
        accounts,
        materials,
        quarter_start(tables.run_day),
    )


def learned_material_group(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Predict missing material groups from material descriptions.

    Material numbers ending in 0 or 5 are held out of training and also predicted to measure accuracy.
    """
    return groups.predict_groups(
        open_tables(spark, data_dir, **options).extracts["materials"]
    )


def customer_segments(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Cluster customers into eight segments by the material groups they buy from.

    The segments help validate the classes of trade to which agreements are granted.
    """
    tables = open_tables(spark, data_dir, **options)
    return segments.segment_customers(
        tables.current_invoice_lines(), tables.extracts["materials"]
    )
