"""Column expressions for prices quoted per pricing unit, such as per 100 pieces."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct, try_divide, when

MONEY_TYPE = "decimal(25,2)"


def is_valid_price(amount: str, unit: str) -> Column:
    """Check that the amount and pricing unit are both positive."""
    return (col(amount) > 0) & (col(unit) > 0)


def price_per_piece(amount: str, unit: str) -> Column:
    """Return the price per piece as a double, or null if the pricing unit is 0."""
    return try_divide(col(amount).cast("double"), col(unit))


def convert_pricing_unit(amount: str, unit: str, new_unit: str) -> Column:
    """Convert the amount to another pricing unit as a double, or null if `unit` is 0.

    Whole cents are exact as doubles, so converting to the same unit leaves the price unchanged.
    """
    return expr(f"try_divide(double({amount} * 100) * {new_unit}, {unit} * 100D)")


def exact_price_per_piece(amount: str, unit: str) -> Column:
    """Return a decimal price per piece for comparisons: 12.30 per 100 equals 123.00 per 1000.

    The quotient has 18 decimal places, enough to distinguish any two prices as long as pricing
    units stay below 300,000 pieces.
    """
    return try_divide(col(amount).cast("decimal(24,7)"), col(unit))


def exact_price(amount: str, unit: str) -> Column:
    """Build a price struct of per-piece `cost` (the sort key), `amount` and `unit`."""
    cost = exact_price_per_piece(amount, unit)
    exact_amount = col(amount).cast("decimal(24,7)")
    return struct(
        cost.alias("cost"), exact_amount.alias("amount"), col(unit).alias("unit")
    )


def lowest_price(amount: str, unit: str) -> Column:
    """Aggregate to the cheapest `exact_price`."""
    return F.min(exact_price(amount, unit))


def compute_extended_price(
    quantity: Column, price: Column, less: Column | None = None
) -> Column:
    """Multiply `quantity` by a `lowest_price` struct and round to cents.

    If `less` is given, it is subtracted from the price first, with the difference floored at 0.

    A price per 12 may have no exact decimal value per piece, so this uses integer arithmetic
    throughout and rounds once, half away from zero.
    """

    def scaled_amount(price_struct: Column) -> Column:
        return (price_struct["amount"] * 10**7).cast("decimal(38,0)")

    numerator = scaled_amount(price)
    denominator = price["unit"].cast("decimal(38,0)") * 10**5
    if less is not None:
        diff = numerator * less["unit"] - scaled_amount(less) * price["unit"]
        numerator = when(diff < 0, 0).otherwise(diff)
        denominator = denominator * less["unit"]
    biased_numerator = 2 * F.abs(numerator * quantity) + denominator
    cents = (biased_numerator - biased_numerator % (2 * denominator)) / (
        2 * denominator
    )
    return (when(quantity < 0, -cents).otherwise(cents) / 100).cast(MONEY_TYPE)


def money_sum(amount: str | Column) -> Column:
    """Sum the amounts as `MONEY_TYPE`, returning 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TYPE)
