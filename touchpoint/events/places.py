"""Normalize carrier, state, country and continent names."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, lower, replace, when

from touchpoint.functions.labels import UNKNOWN
from touchpoint.lake import Lake
from touchpoint.operators.sizing import broadcast_if_small
from touchpoint.sources.raw import APP_EVENTS, GEO_CODES

GEO_CARRIER_COLUMNS = ("carrier", "state", "country_code", "region")

# Carriers that devices report with a country prefix.
CARRIER_REPLACEMENTS = {
    "VN VINAPHONE": "VINAPHONE",
    "VN Vietnamobile": "Vietnamobile",
    "VN MobiFone": "MobiFone",
}

# Substring replacements for full state names, applied in this order.
STATE_REPLACEMENTS = {
    "Djong": "Dong",
    "Djinh": "Dinh",
    " Province": "",
    " City": "",
    "Hanoi": "Ha Noi",
    "Haiphong": "Hai Phong",
    "Djak": "Dak",
}

COUNTRY_REPLACEMENTS = {"Vietnam": "Viet Nam"}

# Values up to this length are looked up as codes; longer values are treated as names.
CODE_LENGTHS = {"state": 3, "country": 2, "continent": 2}


def normalize_geo_and_carrier(df: DataFrame, geo_codes: DataFrame) -> DataFrame:
    """Normalize ``carrier``, ``state``, ``country_code`` and, if present, ``region``.

    Codes missing from ``geo_codes`` become 'unknown'. Null geo values stay null.
    """
    state = col("state")
    for old, new in STATE_REPLACEMENTS.items():
        state = replace(state, lit(old), lit(new))
    # State codes are only unique per country, so resolve them before replacing the country code.
    df = _resolve_geo_names(
        df, "state", state, geo_codes, "state", within=col("country_code")
    )
    df = df.replace(COUNTRY_REPLACEMENTS, subset="country_code")
    df = _resolve_geo_names(
        df, "country_code", col("country_code"), geo_codes, "country", lit("")
    )
    if "region" in df.columns:
        df = _resolve_geo_names(
            df, "region", col("region"), geo_codes, "continent", lit("")
        )
    df = df.replace(CARRIER_REPLACEMENTS, subset="carrier")
    return df.withColumn("carrier", lower(coalesce("carrier", lit("null"))))


def _resolve_geo_names(
    df: DataFrame,
    column: str,
    full_name: Column,
    geo_codes: DataFrame,
    kind: str,
    within: Column,
) -> DataFrame:
    lookup = geo_codes.filter(col("kind") == kind).selectExpr(
        "country_code AS _within", "code AS _code", "name AS _name"
    )
    join_condition = (within == col("_within")) & (col(column) == col("_code"))
    joined = df.join(broadcast_if_small(lookup), join_condition, "left")
    is_code = length(column) <= CODE_LENGTHS[kind]
    resolved_name = when(is_code, coalesce("_name", lit(UNKNOWN))).otherwise(full_name)
    return joined.withColumn(column, resolved_name).drop(*lookup.columns)


def geo_carrier_cleanup(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Return the normalized carrier, state, country and continent for each in-app event."""
    lake = Lake.open(spark, source, store)
    return normalize_geo_and_carrier(
        lake.raw(APP_EVENTS).select("line_id", *GEO_CARRIER_COLUMNS),
        lake.raw(GEO_CODES),
    )
