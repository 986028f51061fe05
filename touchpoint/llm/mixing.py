"""Mix sources to target weights using Poisson resampling.

A source's repetition rate is its target output size divided by its input size. Each document is
repeated a Poisson-distributed number of times with that mean, which handles both downsampling and
upsampling. Sampling is hash-based and deterministic, so reruns and task retries produce the same
rows.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from touchpoint.llm.corpus import materialize_lookup, text_size, unique_column_name
from touchpoint.operators.lineage import materialize

# The tail probability beyond this many standard deviations is below a 53-bit sample's resolution.
_POISSON_STD_DEVS = 9
_SMALL_MEAN_MARGIN = 20

_ANNOTATION_COLUMNS = ("repetition_rate", "copies", "copy", "shuffle_key")


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
    annotate: bool = True,
) -> DataFrame:
    """Resample and shuffle ``docs`` so that each ``source`` appears in proportion to its weight.

    Without ``weights``, each source is weighted by its size raised to ``exponent``, which upweights
    small sources. Source size is the sum of ``size`` (by default, text bytes plus one), and the
    expected output size is ``epochs`` times the input size. Setting ``annotate`` adds
    ``repetition_rate``, ``copies``, ``copy`` (zero-based) and ``shuffle_key``, the key used to
    repartition the rows and sort them within partitions.

    Null is treated as a regular source. Sources that are missing from ``weights`` or have no size
    are dropped. Null text is treated as empty. Rows with the same ID and source get the same number
    of copies; rows with a null ID are sampled by a hash of their text. Empty input yields no rows.
    """
    temp_cols = [
        unique_column_name(docs, f"_{name}")
        for name in ("source", *_ANNOTATION_COLUMNS)
    ]
    source_col, rate_col, num_copies_col, copy_idx_col, shuffle_key_col = temp_cols
    rates = compute_repetition_rates(docs, weights, exponent, epochs, size).select(
        "source", "rate"
    )
    hash_inputs = [lit(seed), "doc_id", when(col("doc_id").isNull(), col("text"))]
    uniform = shiftrightunsigned(xxhash64(*hash_inputs), 11) / float(1 << 53)

    join_condition = col("source").eqNullSafe(col(source_col))
    with_rates = docs.join(
        materialize_lookup(rates.toDF(source_col, rate_col)), join_condition
    )
    with_counts = with_rates.withColumn(
        num_copies_col, poisson_inverse_cdf(col(rate_col), uniform)
    )
    copy_indices = when(
        col(num_copies_col) > 0, sequence(lit(0), col(num_copies_col) - 1)
    )
    replicated = with_counts.withColumn(copy_idx_col, explode(copy_indices))
    keyed = replicated.withColumn(shuffle_key_col, xxhash64(*hash_inputs, copy_idx_col))
    shuffled = keyed.repartition(shuffle_key_col).sortWithinPartitions(shuffle_key_col)
    if annotate:
        shuffled = shuffled.withColumns(
            dict(zip(_ANNOTATION_COLUMNS, map(col, temp_cols[1:])))
        )
    return shuffled.drop(*temp_cols)


def compute_repetition_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Return the ``size``, target ``share`` and required repetition ``rate`` per ``source``."""
    if not all(0 <= value < math.inf for value in (epochs, *(weights or {}).values())):
        raise ValueError("epochs and weights must be finite and not negative")
    size = text_size() + 1 if size is None else size
    sources = docs.groupBy("source").agg(F.sum(size).alias("size")).filter("size > 0")
    if weights is None:
        sources = sources.withColumn("weight", F.pow("size", exponent))
    else:
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = docs.sparkSession.createDataFrame(
            weight_rows, "name string, weight double"
        )
        sources = sources.join(
            weights_df, col("source").eqNullSafe(col("name")), "left"
        )
    sources = materialize(sources)
    total_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    share = col("weight") / (total_weight or 1.0)
    rate = F.round(share * (epochs * (total_size or 0)) / col("size"), 12)
    return sources.filter("weight > 0").select(
        "source", "size", share.alias("share"), rate.alias("rate")
    )


def poisson_inverse_cdf(mean: Column, uniform: Column) -> Column:
    """Return the smallest count at which the Poisson CDF exceeds ``uniform``.

    Probabilities are computed relative to the lowest plausible count and normalized by their sum.
    This avoids the underflow that starting from ``exp(-mean)`` would cause for large means.
    """
    half_width = _POISSON_STD_DEVS * sqrt(mean)
    min_count = greatest(floor(mean - half_width), lit(0))
    counts = sequence(min_count, ceil(mean + half_width) + _SMALL_MEAN_MARGIN)

    def accumulate_cdf(target_mass: Column) -> Column:
        def update_state(acc: Column, count: Column) -> Column:
            mass = acc["mass"] + acc["term"]
            quantile = acc["passed"] + (mass <= target_mass).cast("long")
            return make_state(acc["term"] * mean / (count + 1), mass, quantile)

        return aggregate(
            counts, make_state(lit(1.0), lit(0.0), min_count), update_state
        )

    def make_state(term: Column, mass: Column, quantile: Column) -> Column:
        return struct(term.alias("term"), mass.alias("mass"), quantile.alias("passed"))

    # Wrap the target in a single-element array so it is evaluated once rather than at every step.
    target_mass = array(uniform * accumulate_cdf(lit(0.0))["mass"])
    return transform(target_mass, lambda x: accumulate_cdf(x)["passed"])[0]
