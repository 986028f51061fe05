"""Column expressions for classifying traffic and platforms and handling missing values."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

ORGANIC = "organic"
NON_ORGANIC = "non-organic"
UNKNOWN = "unknown"
OTHER = "other"
WEB = "web"

# Placeholders that clients and exports use for a missing ID, source or campaign label.
MISSING_ID_VALUES = ("", "null", UNKNOWN)
MISSING_SOURCE_VALUES = ("", "null")
MISSING_LABEL_VALUES = ("", "nan")

# Operating system codes used in the login and billing logs.
OS_TYPES = {"android": 1, "ios": 2, WEB: 3}


def is_non_empty(column: str) -> Column:
    return col(column).isNotNull() & (col(column) != "")


def is_valid_id(column: str) -> Column:
    return col(column).isNotNull() & ~col(column).isin(*MISSING_ID_VALUES)


def fill_missing(
    column: str, default: str = UNKNOWN, absent: Sequence[str] = ("",)
) -> Column:
    """Replace nulls and the placeholder values in ``absent`` with ``default``."""
    value = col(column)
    return when(value.isNull() | value.isin(*absent), default).otherwise(value)


def has_unknown_source() -> Column:
    """Check whether the media source is unknown. As a sort key, this puts known sources first."""
    return col("media_source") == UNKNOWN


def report_kind(report: Column) -> Column:
    return (
        when(report.contains("in_app_events"), "in_app_events")
        .when(report.contains("uninstall"), "uninstall")
        .otherwise("install")
    )


def traffic_type(report: Column) -> Column:
    return when(report.contains(ORGANIC), ORGANIC).otherwise(NON_ORGANIC)


def override_organic_labels(
    is_organic: Column, **paid_labels: Column
) -> dict[str, Column]:
    """Return the given label columns, overridden with 'organic' for organic rows."""
    return {
        name: when(is_organic, ORGANIC).otherwise(paid)
        for name, paid in paid_labels.items()
    }


def traffic_labels() -> dict[str, Column]:
    """Return the attribution labels for an app record, based on whether its report is organic."""
    return override_organic_labels(
        col("report").contains(ORGANIC),
        campaign_type=lit(NON_ORGANIC),
        media_source=fill_missing("media_source", absent=MISSING_SOURCE_VALUES),
        campaign=col("campaign"),
        adset=col("adset"),
    )


def os_platform(os_type: Column) -> Column:
    cases = (when(os_type == code, platform) for platform, code in OS_TYPES.items())
    return coalesce(*cases, lit(OTHER))


def device_platform() -> Column:
    """Infer the platform from a device's advertising identifiers."""
    return (
        when(is_non_empty("advertising_id"), "android")
        .when(is_non_empty("idfa") | is_non_empty("idfv"), "ios")
        .otherwise(OTHER)
    )
