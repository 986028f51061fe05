"""Column-level DataFrame utilities."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, lit, lower, nanvl, replace


def normalize_column_name(name: str) -> str:
    """Convert a header to a column name: 'Adset ID' and 'Adset Id' both become 'adset_id'."""
    return name.lower().replace(" ", "_")


def standard_name_of(name: Column) -> Column:
    """Column-expression equivalent of ``normalize_column_name``."""
    return replace(lower(name), lit(" "), lit("_"))


def fill_defaults(df: DataFrame) -> DataFrame:
    """Fill null strings with '' and null or NaN numbers with 0. Other types keep their nulls."""
    return df.fillna("").fillna(0)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in double columns, for sinks that do not support NaN."""
    double_cols = (name for name, dtype in df.dtypes if dtype == "double")
    return df.withColumns({name: nanvl(name, lit(None)) for name in double_cols})


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column that is evaluated exactly once per row.

    Catalyst inlines an ordinary column's expression into every filter that depends on it. It
    cannot do that with the output of a generator.
    """
    return df.withColumn(name, explode(array(expr)))


def get_max_value(df: DataFrame, name: str):
    """Return a column's maximum as a Python object, or None if it has no non-null values."""
    return df.agg(F.max(name)).first()[0]
