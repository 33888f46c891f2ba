"""Exact monetary arithmetic. Amounts are always decimals, so sums do not depend on partitioning."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

# Data type for sums of prices. Sums of discounted prices are already decimal(38,4).
GROSS_TOTAL_TYPE = "decimal(38,2)"

# A line item's gross, discount and net amounts.
LINE_AMOUNT_COLUMNS = ("total_price", "discount_amount", "net_price")

Number = int | float | Decimal


def decimal_literal(number: Number) -> Column:
    """Return a decimal literal, so thresholds such as 0.3 compare without floating-point error."""
    return lit(Decimal(str(number)))


def is_below(amount: Column, limit: Column) -> Column:
    """Check ``amount < limit`` by subtraction, as comparing wide decimals directly loses scale."""
    return amount - limit < 0


def apply_discount(amount: Column) -> Column:
    """Apply the line's discount to ``amount``. Return null if the discount is null."""
    return amount * (Decimal("1.00") - col("discount"))


def cost_amount() -> Column:
    """Return the line's cost of goods. Requires the product's ``unit_cost`` column."""
    return col("quantity") * col("unit_cost")


def line_amount_expressions() -> dict[str, Column]:
    """Map each of the ``LINE_AMOUNT_COLUMNS`` to its expression.

    If the discount is null, only ``total_price`` has a value.
    """
    gross = col("quantity") * col("unit_price")
    return dict(
        zip(
            LINE_AMOUNT_COLUMNS, (gross, gross * col("discount"), apply_discount(gross))
        )
    )


def with_line_amounts(lines: DataFrame) -> DataFrame:
    """Add the ``LINE_AMOUNT_COLUMNS`` unless they are all already present."""
    return (
        lines
        if set(LINE_AMOUNT_COLUMNS) <= set(lines.columns)
        else lines.withColumns(line_amount_expressions())
    )


def gross_sum(amount: Column | str) -> Column:
    """Sum amounts with two decimal places and cast the result to maximum precision."""
    return F.sum(amount).cast(GROSS_TOTAL_TYPE)


def round_to_cents(amount: Column | str) -> Column:
    """Round to the nearest cent, with ties rounded away from zero."""
    return F.round(amount, 2).cast(GROSS_TOTAL_TYPE)


def prorate_amount(amount: Column, numerator: Column, denominator: Column) -> Column:
    """Return ``amount * numerator / denominator``, rounded to the nearest cent.

    ``numerator`` and ``denominator`` must be integers. Decimal division already rounds, and double
    rounding can be off by a cent. The quotient is therefore first truncated exactly to four decimal
    places, which cannot move it across a half-cent boundary.
    """
    scaled = (amount * 10_000).cast("decimal(38,0)") * numerator
    return round_to_cents((scaled - scaled % denominator) / denominator / 10_000)
