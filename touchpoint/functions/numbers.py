"""Numeric and boolean parsing for report fields, and division that handles a zero divisor."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, when

# Revenue per coin purchased, in the billing currency.
REVENUE_PER_COIN = 500

# A plain cast would also accept padding, exponents, 'NaN' and type suffixes such as '1d'.
_NUMBER_PATTERNS = {
    "int": r"\A[+-]?[0-9]+\z",
    "double": r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)\z",
}


def parse_number(text: Column, data_type: str) -> Column:
    """Parse plain decimal notation as an ``int`` or ``double``; return null for anything else."""
    return when(text.rlike(_NUMBER_PATTERNS[data_type]), text.try_cast(data_type))


def parse_metric(text: Column, data_type: str) -> Column:
    """Parse a partner report metric, treating unparseable values such as 'N/A' as 0."""
    return coalesce(parse_number(text, data_type), lit(0))


def flag(text: Column) -> Column:
    """Parse 'true' or 'false' (case-insensitive) as a boolean; return null for anything else."""
    return when(text.rlike(r"(?i)\A(?:true|false)\z"), text.try_cast("boolean"))


def billed_revenue(coins: Column) -> Column:
    return coins * REVENUE_PER_COIN


def safe_divide(numerator: Column | str, divisor: Column | str) -> Column:
    """Divide ``numerator`` by ``divisor``, returning null when the divisor is 0."""
    return try_divide(numerator, divisor)


def total(values: Column | str) -> Column:
    """Sum ``values``, returning 0 for empty or all-null input."""
    return coalesce(F.sum(values), lit(0))
