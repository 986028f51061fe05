"""Extract values from JSON string columns."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from touchpoint.functions.json_text import unwrap_envelope, parse_envelope
from touchpoint.operators.columns import with_column_once


def with_json_object(df: DataFrame, output_col: str, json_text: Column) -> DataFrame:
    """Parse ``json_text`` into a map column, which is null unless it is one valid JSON object."""
    parsed = with_column_once(df, output_col, parse_envelope(json_text))
    return parsed.withColumn(output_col, unwrap_envelope(col(output_col)))


def with_json_paths(
    df: DataFrame, root_col: str, paths: Mapping[str, str]
) -> DataFrame:
    """Add a string column for each name and slash-separated key path in ``paths``.

    ``root_col`` is a column created by ``with_json_object``. Missing paths yield null. Each nested
    object is parsed once, even if several paths share it.
    """
    path_cols: dict[tuple[str, ...], str] = {(): root_col}
    values = {}
    for name, path in paths.items():
        keys = tuple(path.split("/"))
        for depth in range(1, len(keys)):
            prefix = keys[:depth]
            if prefix not in path_cols:
                path_cols[prefix] = f"_level_{len(path_cols)}"
                df = with_json_object(
                    df, path_cols[prefix], col(path_cols[prefix[:-1]])[prefix[-1]]
                )
        values[name] = col(path_cols[keys[:-1]])[keys[-1]]
    return df.withColumns(values).drop(
        *(name for name in path_cols.values() if name != root_col)
    )
