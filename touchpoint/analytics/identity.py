"""Identity resolution: link accounts by shared devices and browsers (households, account farms)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    length,
    lit,
    when,
)

from touchpoint.events.payloads import with_app_fields
from touchpoint.events.registrations import APP_USERS, USER_KEY
from touchpoint.functions.labels import (
    UNKNOWN,
    has_unknown_source,
    is_non_empty,
    is_valid_id,
)
from touchpoint.lake import Lake
from touchpoint.operators.graph import connected_components, propagate_nearest_labels
from touchpoint.operators.lineage import materialize
from touchpoint.operators.skew import salted_lookup
from touchpoint.sources.raw import APP_EVENTS, WEB_EVENTS

# Prefix each link type so that a device and a browser with the same ID do not collide.
_LINK_PREFIXES = {"device_id": "d:", "web_id": "w:"}


def _build_account_links(events: DataFrame, *id_columns: str) -> DataFrame:
    """Return ``member`` and ``link`` per event and ID column; ``link`` is null for a missing ID."""
    links = (
        when(is_valid_id(name), concat(lit(_LINK_PREFIXES[name]), name))
        for name in id_columns
    )
    return events.filter(is_valid_id("customer_user_id")).select(
        col("customer_user_id").alias("member"), explode(array(*links)).alias("link")
    )


def group_linked_accounts(app_events: DataFrame, web_events: DataFrame) -> DataFrame:
    """Return each account with its connected component's ID (the minimum account ID) and size."""
    links = _build_account_links(app_events, "device_id")
    links = materialize(
        links.union(_build_account_links(web_events, "device_id", "web_id")).distinct()
    )
    edges = links.filter(col("link").isNotNull())
    # A link belongs to exactly one component, so assign it to its minimum member to count it once.
    link_owners = edges.groupBy("link").agg(F.min("member").alias("member"))
    combined = links.select("member").unionByName(link_owners, allowMissingColumns=True)
    combined = combined.unionByName(
        connected_components(edges), allowMissingColumns=True
    )

    def count_links(id_column: str) -> Column:
        return count_if(col("link").startswith(_LINK_PREFIXES[id_column]))

    accounts = materialize(
        combined.groupBy("member").agg(
            coalesce(F.min("component"), "member").alias("group_id"),
            count_links("device_id").alias("devices"),
            count_links("web_id").alias("browsers"),
        )
    )
    groups = accounts.groupBy("group_id").agg(
        count("*").alias("accounts"),
        F.sum("devices").alias("devices"),
        F.sum("browsers").alias("browsers"),
    )
    members = accounts.selectExpr("member AS account_id", "group_id")
    return salted_lookup(members, groups, ["group_id"], "account_id").select(
        "account_id", *groups.columns
    )


def _game_scoped_id(id_column: str) -> Column:
    """Build an ID that is unique across games and preserves the sort order within a game."""
    return concat_ws(":", length("game_code").cast("string"), "game_code", id_column)


def suggest_sources(users: DataFrame, events: DataFrame) -> DataFrame:
    """Match each unattributed user to the nearest attributed user in the game's device graph."""
    users = materialize(
        users.select(
            *USER_KEY, "media_source", _game_scoped_id("user_id").alias("member")
        )
    )
    device_events = with_app_fields(events.filter(is_non_empty("device_id")), "user_id")
    edges = device_events.select(
        _game_scoped_id("user_id").alias("member"),
        _game_scoped_id("device_id").alias("link"),
    )
    labels = users.select(
        "member", when(~has_unknown_source(), col("member")).alias("label")
    )
    labeled_edges = salted_lookup(
        materialize(edges.distinct()), labels, ["member"], "link", "inner"
    )
    donors = users.selectExpr(
        "member AS label",
        "user_id AS donor_user_id",
        "media_source AS suggested_source",
    )
    nearest = salted_lookup(
        propagate_nearest_labels(materialize(labeled_edges)),
        donors,
        ["label"],
        "member",
    )
    return (
        users.filter(has_unknown_source())
        .join(nearest, "member", "left")
        .select(*USER_KEY, "donor_user_id", "hops", "suggested_source")
        .fillna(UNKNOWN, ["suggested_source"])
    )


def identity_graph_components(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Group accounts that are linked, directly or transitively, by shared devices and browsers."""
    lake = Lake.open(spark, source, store)
    return group_linked_accounts(lake.raw(APP_EVENTS), lake.raw(WEB_EVENTS))


def attribution_link_propagation(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Infer a likely media source for unattributed users from users who share their devices."""
    lake = Lake.open(spark, source, store)
    return suggest_sources(lake.rows(APP_USERS), lake.raw(APP_EVENTS))
