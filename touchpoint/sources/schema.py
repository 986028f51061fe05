"""Explicit schema definitions. The library never infers a schema from data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class Schema:
    """Ordered column names and types, declared as ``"name type, name type"``.

    Unlike ``StructType.fromDDL``, it needs no SparkSession, so tables can be module constants.
    """

    def __init__(self, ddl: str) -> None:
        self.types: dict[str, str] = dict(
            column.split() for column in ddl.split(",") if column.strip()
        )

    @classmethod
    def text(cls, *names: str) -> Schema:
        return cls(", ".join(f"{name} string" for name in names))

    @property
    def names(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.types.items()
        )

    def __add__(self, other: Schema) -> Schema:
        """Merge two schemas. A shared column keeps its position and takes the type in ``other``."""
        return Schema(f"{self.ddl}, {other.ddl}")

    def pick(self, *names: str) -> Schema:
        return Schema(", ".join(f"{name} {self.types[name]}" for name in names))

    def without(self, *names: str) -> Schema:
        return self.pick(*(name for name in self.types if name not in names))

    def conform(self, df: DataFrame) -> DataFrame:
        """Select exactly this schema's columns, in order, and cast them to the declared types."""
        return self._select(df, "CAST(`{name}` AS {kind})")

    def parse(self, df: DataFrame) -> DataFrame:
        """Like ``conform``, but for raw string input: values that fail to cast become null."""
        return self._select(df, "TRY_CAST(`{name}` AS {kind})")

    def empty(self, spark: SparkSession) -> DataFrame:
        return self._select(spark.range(0), "CAST(NULL AS {kind})").limit(0)

    def _select(self, df: DataFrame, expr_template: str) -> DataFrame:
        aliased_template = expr_template + " AS `{name}`"
        return df.selectExpr(
            *(
                aliased_template.format(name=name, kind=data_type)
                for name, data_type in self.types.items()
            )
        )
