"""Column expressions for ERP codes and numbers, where '' means "not set"."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, lpad, nullif, substring


def is_non_empty(column: str) -> Column:
    """Check that the column is not ''. Null input yields null, which filters treat as false."""
    return col(column) != ""


def null_if_empty(column: str) -> Column:
    """Replace empty strings with null."""
    return nullif(col(column), lit(""))


def zero_pad(column: str | Column, width: int) -> Column:
    """Format a number for the ERP by left-padding with zeros or truncating to `width`."""
    return lpad(column, width, "0")


def last_non_empty(*columns: str) -> Column:
    """Return the last non-empty value, falling back to the first column unchanged."""
    return coalesce(
        *(null_if_empty(name) for name in reversed(columns[1:])), col(columns[0])
    )


def is_flag_set(flags_col: str, position: int | Column) -> Column:
    """Check whether the digit at the 1-based `position` is '1'."""
    return substring(flags_col, position, 1) == "1"
