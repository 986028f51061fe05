"""Route the events of a channel (app or web) to event tables by event name."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, substr, when

from touchpoint.scope import Scope
from touchpoint.sources.folder import Folder
from touchpoint.sources.partitioned_table import PartitionedTable
from touchpoint.sources.schema import Schema

UNROUTED = "unrouted"


@dataclass(frozen=True, eq=False)
class Route:
    """Routing rule for one event table: event names to match and payload fields to extract.

    A name matches if it is one of ``events``, starts with ``prefix``, or is one of
    ``game_events`` followed by the game code. ``taken_from`` maps an output column to its source
    payload field when their names differ.
    """

    name: str
    fields: Sequence[str] = ()
    events: Sequence[str] = ()
    prefix: str | None = None
    game_events: Sequence[str] = ()
    taken_from: Mapping[str, str] = field(default_factory=dict)

    def matches(self) -> Column:
        event = col("event_name")
        condition = (
            event.startswith(self.prefix) if self.prefix else event.isin(*self.events)
        )
        for event_prefix in self.game_events:
            condition |= event == concat(lit(event_prefix), col("game_code"))
        return condition

    def payload_fields(self) -> list[str]:
        return [self.taken_from.get(column, column) for column in self.fields]

    def number(self) -> Column:
        """Parse the integer after the event name prefix; null unless it is 1 to 9 digits."""
        suffix = substr("event_name", lit(len(self.prefix) + 1))
        return when(
            self.matches() & suffix.rlike(r"\A[0-9]{1,9}\z"), suffix.try_cast("int")
        )


@dataclass(frozen=True, eq=False)
class Channel:
    """The event tables of one channel, stored as ``<folder>/event_table=<name>/<game>/<day>``.

    The tables share a parent folder, so all can be written in a single pass. ``below_day`` lists
    additional partition columns, letting jobs that write different partitions run concurrently.
    """

    folder: str
    line_columns: Schema
    day_column: str
    routes: Sequence[Route]
    with_fields: Callable[..., DataFrame]
    below_day: tuple[str, ...] = ()

    def route(self, name: str) -> Route:
        for route in self.routes:
            if route.name == name:
                return route
        raise ValueError(
            f"{name!r} is not one of {[route.name for route in self.routes]}"
        )

    def table(self, route: Route) -> PartitionedTable:
        return PartitionedTable(
            f"{self.folder}/event_table={route.name}",
            self.line_columns + Schema.text(*route.fields),
            ("game_code", self.day_column, *self.below_day),
            self.day_column,
        )

    def all_tables(self) -> PartitionedTable:
        """Return a combined table with the columns of every event table, plus ``event_table``."""
        fields = (column for route in self.routes for column in route.fields)
        return PartitionedTable(
            self.folder,
            self.line_columns + Schema.text(*fields, "event_table"),
            ("event_table", "game_code", self.day_column, *self.below_day),
            self.day_column,
        )

    def payload_fields(self) -> list[str]:
        return list(
            dict.fromkeys(
                name for route in self.routes for name in route.payload_fields()
            )
        )

    def unrouted(self, events: DataFrame) -> DataFrame:
        """Return the events that match no route."""
        labelled = events.withColumn("event_table", self.event_table())
        return labelled.filter(col("event_table") == UNROUTED)

    def routed(self, events: DataFrame) -> DataFrame:
        """Return the events that match a route, with the target table name in ``event_table``."""
        labelled = events.withColumn("event_table", self.event_table())
        return labelled.filter(col("event_table") != UNROUTED)

    def event_table(self) -> Column:
        """Return each event's target table name, or 'unrouted' if no route matches."""
        names = (when(route.matches(), route.name) for route in self.routes)
        return coalesce(*names, lit(UNROUTED))

    def rows(self, events: DataFrame, route: Route) -> DataFrame:
        """Build the rows of one event table from the events that match ``route``."""
        df = self.with_fields(events.filter(route.matches()), *route.payload_fields())
        df = df.withColumnsRenamed({old: new for new, old in route.taken_from.items()})
        return self.table(route).schema.conform(df).fillna("")

    def store(
        self, store: Folder, events: DataFrame, route: Route, scope: Scope
    ) -> None:
        """Overwrite the partitions in ``scope`` for one event table."""
        self.table(route).replace(store, self.rows(events, route), scope)

    def store_all(
        self, store: Folder, events: DataFrame, scope: Scope, gather: bool = True
    ) -> None:
        """Overwrite the partitions in ``scope`` for all event tables, in one scan and one commit.

        Each table's files include the other tables' columns as all-null columns. These take
        negligible space and are not part of its declared schema. Pass ``gather=False`` to skip the
        shuffle when the events are already co-located by game and day.
        """
        cases_by_column: dict[str, list[Column]] = {}
        for route in self.routes:
            matches_route = col("event_table") == route.name
            for column, source in zip(route.fields, route.payload_fields()):
                cases_by_column.setdefault(column, []).append(
                    when(matches_route, col(source))
                )
        df = self.with_fields(self.routed(events), *self.payload_fields()).fillna("")
        df = df.withColumns(
            {name: coalesce(*cases) for name, cases in cases_by_column.items()}
        )
        replace(self.all_tables(), gathers=gather).replace(store, df, scope)
