"""Shard a corpus by clustering its metadata columns along a Hilbert curve.

Adjacent points on the curve are close in every dimension. Each shard or file therefore covers a
narrow range of every clustering column, so a filter on any of them can skip most files.
"""

from bisect import bisect_left
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    desc,
    floor,
    from_json,
    get,
    getbit,
    greatest,
    lit,
    log2,
    row_number,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)

from touchpoint.llm.corpus import unique_column_name
from touchpoint.parallel import run_concurrently

DIMENSIONS = ("lang", "source", "n_chars")
MAX_DIMENSIONS = 5
MAX_CURVE_BITS = 40

# Maximum number of sections (range partitions) of the curve, each ranked in a separate task.
MAX_SECTIONS = 1 << 15
_SUMMARY_VALUES_PER_PART = 32


def assign_shards(
    docs: DataFrame,
    num_shards: int = 8,
    dimensions: Sequence[str] = DIMENSIONS,
    bits: int = 6,
    size: Column | None = None,
) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot``, the zero-based row number within the shard.

    Each of the ``dimensions``, which may have any orderable type, is quantised into ``2 ** bits``
    buckets at its exact quantiles. Buckets have equal row counts, except that equal values share
    a bucket and nulls go in the lowest. Shards are contiguous ranges of the curve. Their row
    counts differ by at most one or, if an integer ``size`` column is given, their total sizes are
    balanced to within one row.

    Nulls sort first in each dimension, and a null or negative size counts as 0. Ties on the curve
    index are broken by a hash of the id, which spreads a hot key across tasks and shards.
    Duplicate rows each get a slot. If there are fewer rows than shards, some shards are empty.
    """
    if num_shards < 1 or not 0 < len(dimensions) <= MAX_DIMENSIONS:
        raise ValueError(f"need a shard or more, and 1 to {MAX_DIMENSIONS} dimensions")
    if not 0 < bits * len(dimensions) <= MAX_CURVE_BITS:
        raise ValueError(f"the curve may have up to {MAX_CURVE_BITS} bits")
    spark = docs.sparkSession
    boundaries = run_concurrently(
        spark,
        *(
            lambda name=name: _compute_quantile_boundaries(docs, col(name), 1 << bits)
            for name in dimensions
        ),
    )
    coordinates = [
        _bucket_index(col(name), bounds) for name, bounds in zip(dimensions, boundaries)
    ]

    tiebreak_col, weight_col, key_col = (
        unique_column_name(docs, name) for name in ("tie", "weight", "key")
    )
    df = docs.withColumns(
        {
            tiebreak_col: shiftrightunsigned(
                xxhash64("doc_id", *dimensions), bits * len(coordinates) + 1
            ),
            weight_col: lit(1) if size is None else greatest(size.cast("long"), lit(0)),
            "curve_index": hilbert_index(coordinates, bits),
        }
    )
    df = df.withColumn(
        key_col,
        shiftleft("curve_index", 63 - bits * len(coordinates)) + col(tiebreak_col),
    )
    return _split_into_shards(df, key_col, weight_col, num_shards, size is None).drop(
        tiebreak_col, weight_col, key_col
    )


def write_shards(
    sharded_df: DataFrame,
    path: str,
    dimensions: Sequence[str] = DIMENSIONS,
    rows_per_file: int = 100_000,
) -> DataFrame:
    """Write the output of ``assign_shards`` to a new directory as Parquet, partitioned by shard.

    Returns a manifest with one row per ``file``: its ``shard``, ``rows`` and ``first_slot``, plus
    ``min_`` and ``max_`` statistics for each dimension, which readers use for data skipping.
    """
    sorted_df = sharded_df.sortWithinPartitions("shard", "slot")
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)
    written_df = sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)
    column_stats = [F.min(name).alias(f"min_{name}") for name in dimensions]
    column_stats += [F.max(name).alias(f"max_{name}") for name in dimensions]
    by_file = written_df.groupBy(
        written_df.metadataColumn("_metadata")["file_path"].alias("file"), "shard"
    )
    return by_file.agg(
        F.count("*").alias("rows"), F.min("slot").alias("first_slot"), *column_stats
    )


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Compute a point's Hilbert index from a state transition table, one bit plane at a time."""
    dimensions = len(coordinates)
    table = _long_array(_hilbert_table(dimensions))

    def process_bit_plane(acc: Column, plane: Column) -> Column:
        point = acc["point"]
        axis_bits = (
            getbit(point[axis], plane) * (1 << axis) for axis in range(dimensions)
        )
        entry = table[reduce(Column.__add__, axis_bits, acc["state"]).cast("int")]
        digit = entry % (1 << dimensions)
        return make_state(
            point, entry - digit, shiftleft(acc["index"], dimensions) + digit
        )

    def make_state(point: Column, state_offset: Column, index: Column) -> Column:
        return struct(
            point.alias("point"), state_offset.alias("state"), index.alias("index")
        )

    zero = lit(0).cast("long")
    planes = sequence(lit(bits - 1), lit(0))
    return aggregate(
        planes, make_state(array(*coordinates), zero, zero), process_bit_plane
    )["index"]


def _hilbert_table(dimensions: int) -> list[int]:
    """Build the transition table mapping state offset + corner to next state offset + digit.

    A state consists of the curve's entry corner and exit axis for a cube, as in Hamilton,
    "Compact Hilbert Indices" (2006).
    """
    num_corners = 1 << dimensions
    gray_codes = [digit ^ digit >> 1 for digit in range(num_corners)]

    def rotate_left(value: int, shift: int) -> int:
        shift %= dimensions
        return (value << shift | value >> dimensions - shift) % num_corners

    table = []
    for entry in range(num_corners):
        for axis in range(dimensions):
            for corner in range(num_corners):
                digit = gray_codes.index(rotate_left(corner ^ entry, -axis - 1))
                odd_digit = digit - 1 | 1
                subcube_entry = gray_codes[odd_digit - 1] if digit else 0
                subcube_axis = (
                    (odd_digit ^ odd_digit + 1).bit_length() - 1 if digit else 0
                )
                next_entry = entry ^ rotate_left(subcube_entry, axis + 1)
                next_axis = (axis + subcube_axis + 1) % dimensions
                table.append(
                    (next_entry * dimensions + next_axis) * num_corners + digit
                )
    return table


def _compute_quantile_boundaries(
    df: DataFrame, value: Column, num_buckets: int
) -> Column:
    """Return an array of the ``num_buckets - 1`` exact quantiles of ``value``, ignoring nulls.

    Quantiles come from cumulative value counts. If the summary cannot hold every distinct value,
    it is only used to range-partition the cumulative sum into sections.
    """
    counts_df = _count_values(df, value)
    num_sections = _section_count(df)
    summary, is_complete = _build_quantile_summary(
        counts_df, max(num_buckets, num_sections)
    )
    if is_complete:
        return _value_array(counts_df, _quantiles(summary, num_buckets))

    boundaries = _value_array(counts_df, _quantiles(summary, num_sections))
    counts_df = counts_df.withColumn("section", _bucket_index(col("value"), boundaries))
    totals = dict(counts_df.groupBy("section").agg(F.sum("count")).collect())
    offsets = [
        0,
        *accumulate(totals.get(section, 0) for section in range(num_sections)),
    ]
    target_ranks = [
        -(-offsets[-1] * bucket // num_buckets) for bucket in range(1, num_buckets)
    ]
    running_count = F.sum("count").over(Window.partitionBy("section").orderBy("value"))
    ranked_df = counts_df.withColumn(
        "last", _long_array(offsets)[col("section")] + running_count
    )

    def count_targets_up_to(position: Column) -> Column:
        return _bucket_index(position + 1, _long_array(target_ranks))

    is_quantile = count_targets_up_to(col("last")) > count_targets_up_to(
        col("last") - col("count")
    )
    value_by_rank = dict(
        ranked_df.filter(is_quantile).select("last", "value").collect()
    )
    end_ranks = sorted(value_by_rank)
    return _value_array(
        counts_df,
        [
            value_by_rank[end_ranks[bisect_left(end_ranks, rank)]]
            for rank in target_ranks
        ],
    )


def _count_values(df: DataFrame, value: Column) -> DataFrame:
    return df.groupBy(value.alias("value")).count().filter("value IS NOT NULL")


def _section_count(df: DataFrame) -> int:
    return min(
        4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), MAX_SECTIONS
    )


def _build_quantile_summary(
    counts_df: DataFrame, num_buckets: int
) -> tuple[list[tuple], bool]:
    """Return sorted (value, estimated row count) pairs and whether they include every value.

    Exact value counts are reduced to a fixed size by priority sampling (Duffield, Lund and Thorup,
    2007). Unlike a quantile sketch, this supports any type and does not depend on partitioning.
    """
    uniform = (shiftrightunsigned(xxhash64("value"), 11) + 1) / float(1 << 53)
    priority_df = counts_df.withColumn("priority", col("count") / uniform)
    sample_size = num_buckets * _SUMMARY_VALUES_PER_PART
    summary = (
        priority_df.orderBy(desc("priority"), "value")
        .limit(sample_size)
        .orderBy("value")
        .collect()
    )
    threshold = (
        min(row["priority"] for row in summary) if len(summary) == sample_size else 0
    )
    return [(row["value"], max(row["count"], threshold)) for row in summary], len(
        summary
    ) < sample_size


def _quantiles(summary: list[tuple], num_buckets: int) -> list:
    """Return the ``num_buckets - 1`` values that split a summary into equal-weight buckets."""
    cumulative_weights = list(accumulate(weight for _, weight in summary))
    targets = (
        [
            cumulative_weights[-1] * bucket / num_buckets
            for bucket in range(1, num_buckets)
        ]
        if summary
        else []
    )
    return [summary[bisect_left(cumulative_weights, target)][0] for target in targets]


def _value_array(counts_df: DataFrame, values: list) -> Column:
    data_type = counts_df.schema["value"].dataType.simpleString()
    return (
        _long_array(values)
        if data_type == "bigint"
        else lit(values).cast(f"array<{data_type}>")
    )


def _bucket_index(value: Column, boundaries: Column) -> Column:
    """Count the sorted ``boundaries`` that are less than ``value``, using binary search."""
    highest_bit = floor(log2(F.size(boundaries) + 1)).cast("int")
    steps = transform(
        sequence(highest_bit, lit(0)), lambda bit: F.pow(2, bit).cast("int")
    )

    def binary_search(target: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            return when(
                get(boundaries, index + step - 1) < target, index + step
            ).otherwise(index)

        return aggregate(steps, lit(0), advance)

    # Wrap the value in a one-element array so it is evaluated once rather than at every step.
    return transform(array(value), binary_search)[0]


def _split_into_shards(
    df: DataFrame, key_col: str, weight_col: str, num_shards: int, by_row_count: bool
) -> DataFrame:
    """Assign shards and slots by ranking rows within each section and adding section offsets."""
    key_counts_df = _count_values(df, col(key_col))
    num_sections = _section_count(df)
    summary, _ = _build_quantile_summary(key_counts_df, num_sections)
    boundaries = _value_array(key_counts_df, _quantiles(summary, num_sections))
    section_col = unique_column_name(df, "section")
    rank_col = unique_column_name(df, "rank")
    df = df.withColumn(section_col, _bucket_index(col(key_col), boundaries))
    counts = [0] * num_sections
    weights = [0] * num_sections
    for section, count, total_weight in (
        df.groupBy(section_col).agg(F.count("*"), F.sum(weight_col)).collect()
    ):
        counts[section], weights[section] = count, total_weight

    def get_section_offset(totals: list[int]) -> Column:
        return _long_array([0, *accumulate(totals)])[col(section_col)]

    window = Window.partitionBy(section_col).orderBy(key_col, "doc_id", weight_col)
    running_weight = F.sum(weight_col).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    shard_starts = [
        -(-max(sum(weights), 1) * shard // num_shards) for shard in range(num_shards)
    ]
    weight_offset = get_section_offset(weights) + running_weight - col(weight_col)
    global_rank = get_section_offset(counts) + row_number().over(window) - 1
    ranked_df = df.withColumns({rank_col: global_rank, weight_col: weight_offset})
    ranked_df = ranked_df.withColumn(
        "shard", _bucket_index(col(weight_col) + 1, _long_array(shard_starts[1:]))
    )
    if not by_row_count:
        min_rank_by_shard = dict(
            ranked_df.groupBy("shard").agg(F.min(rank_col)).collect()
        )
        shard_starts = [min_rank_by_shard.get(shard, 0) for shard in range(num_shards)]
    slot = col(rank_col) - _long_array(shard_starts)[col("shard")]
    return ranked_df.withColumn("slot", slot).drop(section_col, rank_col)


def _long_array(values: Sequence[int]) -> Column:
    """Build a constant array from a single JSON literal to avoid one expression per element."""
    return from_json(lit(str(list(values))), "array<long>")
