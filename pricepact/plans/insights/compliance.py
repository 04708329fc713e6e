"""Check invoice lines' eligibility for their referenced agreement as of the invoice date."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from pricepact.columns import (
    AGREEMENT,
    CUSTOMER,
    DOCUMENT,
    INVOICE_DATE,
    ITEM,
    MATERIAL,
)
from pricepact.functions.codes import is_non_empty
from pricepact.functions.dates import parse_date
from pricepact.operators.periods import with_validity_flag
from pricepact.plans.nightly.dated import DatedCustomers, DatedMaterials
from pricepact.sources.scratch import stored


def audit_lines(
    lines: DataFrame, customers: DatedCustomers, materials: DatedMaterials
) -> DataFrame:
    """Return `customer_eligible` and `material_covered` for each line that references an agreement.

    Both flags are null if the invoice date is missing or invalid.
    """
    line_cols = (DOCUMENT, ITEM, AGREEMENT)
    agreement_lines = stored(
        lines.filter(is_non_empty(AGREEMENT)).select(
            *line_cols, CUSTOMER, MATERIAL, INVOICE_DATE
        )
    )
    coverage = materials.coverage_periods(agreement_lines)
    flagged_lines = customers.flag_eligible(agreement_lines, INVOICE_DATE, "eligible")
    has_valid_date = parse_date(INVOICE_DATE).isNotNull()
    return with_validity_flag(
        flagged_lines, coverage, [AGREEMENT, MATERIAL], INVOICE_DATE, "covered"
    ).select(
        *line_cols,
        when(has_valid_date, col("eligible")).alias("customer_eligible"),
        when(has_valid_date, col("covered")).alias("material_covered"),
    )
