"""The date range and column filters that define what one run reads and overwrites."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

# A refresh covers its run date and this many days before it.
LOOKBACK_DAYS = 7

FilterValues = str | Collection[str] | None


@dataclass(frozen=True)
class Scope:
    """An inclusive date range, and the values allowed in columns such as ``game_code``.

    ``None`` always means "no restriction", so ``Scope()`` matches every row.
    """

    first_day: date | None = None
    last_day: date | None = None
    values: Mapping[str, tuple[str, ...]] = field(default_factory=dict)

    @classmethod
    def between(
        cls, first_day: date | None, last_day: date | None, **values: FilterValues
    ) -> Scope:
        if first_day and last_day and first_day > last_day:
            raise ValueError(
                f"the first day {first_day} is after the last day {last_day}"
            )
        filters = {
            name: (allowed,) if isinstance(allowed, str) else tuple(allowed)
            for name, allowed in values.items()
            if allowed is not None
        }
        return cls(first_day, last_day, filters)

    @classmethod
    def of(cls, **values: FilterValues) -> Scope:
        """Create a scope with column filters only and no date bounds."""
        return cls.between(None, None, **values)

    @classmethod
    def on(cls, day: date | None, **values: FilterValues) -> Scope:
        return cls.between(day, day, **values)

    @classmethod
    def lookback(cls, run_date: date | None, **values: FilterValues) -> Scope:
        """Create a scope for the eight-day window ending on ``run_date``."""
        first_day = run_date - timedelta(days=LOOKBACK_DAYS) if run_date else None
        return cls.between(first_day, run_date, **values)

    @property
    def only_day(self) -> date | None:
        return self.first_day if self.first_day == self.last_day else None

    def includes(self, day: date) -> bool:
        return (self.first_day or day) <= day <= (self.last_day or day)

    def within(self, other: Scope) -> Scope:
        """Intersect the two date ranges, keeping this scope's filters. The result may be empty."""
        first_day = max(filter(None, (self.first_day, other.first_day)), default=None)
        last_day = min(filter(None, (self.last_day, other.last_day)), default=None)
        return Scope(first_day, last_day, self.values)

    def on_all_days(self) -> Scope:
        return Scope(values=self.values)

    def allows(self, column: str, value: str) -> bool:
        return column not in self.values or value in self.values[column]

    def touches_week(self, week_start: date) -> bool:
        starts_by_week_end = (self.first_day or week_start) - week_start < timedelta(
            weeks=1
        )
        return starts_by_week_end and week_start <= (self.last_day or week_start)

    def only_by(self, columns: Collection[str]) -> Scope:
        """Return a scope with the same date range and only the filters on ``columns``."""
        filters = {
            name: allowed for name, allowed in self.values.items() if name in columns
        }
        return replace(self, values=filters)

    def condition(self, day_column: str | None = None) -> Column:
        """Build the filter predicate for this scope, applying the date range to ``day_column``."""
        predicate = lit(True)
        if self.first_day:
            predicate &= col(day_column).cast("date") >= self.first_day
        if self.last_day:
            predicate &= col(day_column).cast("date") <= self.last_day
        for name, allowed in self.values.items():
            predicate &= col(name).isin(list(allowed))
        return predicate


FULL_SCOPE = Scope()
