"""Money, totals and ratios. Amounts stay exact decimals; only ratios are floating point."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, translate, trim, try_divide, when

from crewledger.functions.columns import ColumnOrName, as_column

MONEY_TYPE = "decimal(12,2)"
TOTAL_TYPE = "decimal(22,2)"
WEIGHTED_TOTAL_TYPE = "decimal(28,6)"


def parse_money(text: ColumnOrName) -> Column:
    """Parse a currency string such as ``$120,000.00``. Invalid values become null, never 0."""
    return trim(translate(text, "$,", "")).try_cast(MONEY_TYPE)


def or_zero(amount: ColumnOrName) -> Column:
    """Replace a null amount with 0."""
    return coalesce(amount, lit(0))


def total(amount: ColumnOrName, data_type: str = TOTAL_TYPE) -> Column:
    """Aggregate to an exact sum, returning 0 for empty or all-null input."""
    return or_zero(F.sum(amount)).cast(data_type)


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null if ``denominator`` is null or 0."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio as a percentage, or null if ``denominator`` is null or 0."""
    return safe_divide(as_column(numerator) * 100, denominator)


def percent_above(amount: ColumnOrName, base: ColumnOrName) -> Column:
    """Return the percent change from ``base`` to ``amount``; null unless ``base`` is positive."""
    base = as_column(base)
    return when(base > 0, percent(as_column(amount) - base, base))
