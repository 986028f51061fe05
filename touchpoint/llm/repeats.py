"""Exact substring deduplication using a sparse suffix array built by a distributed merge sort.

1. Each task sorts the suffixes that start at anchors (see ``anchors``) into runs. Identical
   segments within a run are resolved immediately, and only one representative is shuffled.
2. Runs are partitioned into buckets by prefix, front-coded and shuffled. Large bucket counts need
   several shuffle stages, each of which merges and deduplicates again. However often a passage
   repeats, its bucket therefore receives it only once from each of a bounded number of runs.
3. Each bucket's runs are merged with an LCP loser tree (see ``suffix_runs``), producing its part
   of the suffix array and the LCP array. Repeated windows are extracted from these arrays.

Hashes are only used to choose anchors and buckets. Equality is checked on the bytes, so the result
is exact. The number of buckets scales with the corpus to keep each bucket small.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    lit,
    sort_array,
    when,
    xxhash64,
)

from touchpoint.llm.anchors import flatten_binary_array, probe_corpus, seed_length
from touchpoint.llm.corpus import text_bytes, unique_column_name
from touchpoint.llm.suffix_runs import Run, merge, compute_lcp_array
from touchpoint.llm.workers import Batches, map_batches, slice_by_bytes
from touchpoint.operators.lineage import materialize

BUCKET_BYTES = 4 << 20
RUN_SUFFIXES = 100_000
FAN_OUT = 1024

# A suffix's location is (doc_id, digest, anchor). This sentinel anchor marks its span as resolved.
_RESOLVED = -1
# Spark strings are always shorter than this, so both offsets of a span can be packed into one long.
_MAX_BYTES = 1 << 31
_BLOCK_ARROW_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "size": pa.int32(),
        "numbers": pa.binary(),
        "strings": pa.binary(),
        "settled": pa.binary(),
    }
)
_BLOCK_SPARK_SCHEMA = (
    "bucket long, size int, numbers binary, strings binary, settled binary"
)
_SPAN_COLUMNS = ["doc_id", "digest", "start", "end"]


def remove_repeated_substrings(
    docs: DataFrame,
    window: int = 200,
    bucket_bytes: int = BUCKET_BYTES,
    run_suffixes: int = RUN_SUFFIXES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove every byte covered by a substring of ``window`` bytes that occurs more than once.

    Adds ``removed_spans`` (the maximal removed ranges, as byte offsets ``start`` and ``end``),
    ``kept_bytes`` and ``kept_text``, which omits any partial UTF-8 characters left by the removal.
    All occurrences are removed, including overlapping ones within a text. Matches never span texts.

    Null text is treated as empty. Duplicate rows count as separate occurrences, and ids may be null
    or non-unique. Texts are never truncated, and empty input produces empty output.

    The last three arguments only affect performance: the text bytes per bucket, the number of
    suffixes a task sorts at a time, and the maximum number of parts per run in one shuffle stage.
    """
    if window < 8 or fan_out < 2:
        raise ValueError("window must be 8 bytes or more, and fan_out 2 or more")
    doc_id = coalesce(col("doc_id").cast("long"), lit(0))
    digest = xxhash64(text_bytes())
    texts = docs.select(doc_id, digest, text_bytes()).toDF(
        "doc_id", "digest", "content"
    )
    spans = _find_repeated_spans(texts, window, bucket_bytes, run_suffixes, fan_out)

    id_col, digest_col, spans_col = (
        unique_column_name(docs, n) for n in ("owner", "digest", "found")
    )
    packed_spans = sort_array(collect_set(col("start") * _MAX_BYTES + col("end")))
    spans_by_doc = spans.groupBy("doc_id", "digest").agg(packed_spans)
    # The spans grow with the corpus. Materialize them so adaptive execution can split skewed keys.
    spans_by_doc = materialize(spans_by_doc.toDF(id_col, digest_col, spans_col))
    joined = docs.join(
        spans_by_doc, (doc_id == col(id_col)) & (digest == col(digest_col)), "left"
    )
    matched_content = when(col(spans_col).isNotNull(), text_bytes())
    cleaned = col(spans_col)
    output_columns = {
        "removed_spans": cleaned["spans"],
        "kept_bytes": coalesce(cleaned["kept"], text_bytes()),
        "kept_text": coalesce(
            cleaned["mended"], cleaned["kept"].cast("string"), "text", lit("")
        ),
    }
    joined = joined.withColumn(
        spans_col, _remove_spans(matched_content, col(spans_col))
    )
    return joined.withColumns(output_columns).drop(id_col, digest_col, spans_col)


@dataclass(frozen=True)
class _ShuffleStage:
    """Routes each suffix to a bucket in the group of ``stride`` buckets containing its target.

    The final stage has a stride of 1. Earlier stages avoid splitting a run into many tiny blocks.
    """

    seed: int
    buckets: int
    stride: int

    def blocks(
        self,
        order: list[int],
        suffixes: list,
        left_contexts: list,
        locations: np.ndarray,
        resolved_spans: np.ndarray,
    ) -> pa.RecordBatch:
        """Partition the rows in ``order`` into runs, spreading ``resolved_spans`` evenly over them."""
        hashes = np.array([crc32(suffixes[row][: self.seed]) for row in order])
        groups = hashes % self.buckets // self.stride * self.stride
        group_order = np.argsort(groups, kind="stable")
        base_buckets, starts = np.unique(groups[group_order], return_index=True)
        buckets = base_buckets + hashes.sum() % np.minimum(
            self.stride, self.buckets - base_buckets
        )
        partitions = np.split(np.array(order)[group_order], starts[1:])
        blocks = [
            Run.of(rows.tolist(), suffixes, left_contexts, locations).encode()
            | {"bucket": bucket, "settled": span_chunk.tobytes()}
            for bucket, rows, span_chunk in zip(
                buckets, partitions, np.array_split(resolved_spans, len(partitions))
            )
        ]
        return pa.RecordBatch.from_pylist(blocks, _BLOCK_ARROW_SCHEMA)

    def forward(self, blocks: DataFrame) -> DataFrame:
        def merge_and_partition(bucket: pa.Table) -> pa.Table:
            run, resolved_spans = _merge_blocks(bucket)
            order, locations, duplicate_spans = _resolve_duplicates(
                run.suffixes, run.leads, run.places
            )
            resolved_spans = np.concatenate([resolved_spans, duplicate_spans])
            return pa.table(
                self.blocks(order, run.suffixes, run.leads, locations, resolved_spans)
            )

        return blocks.groupBy("bucket").applyInArrow(
            merge_and_partition, _BLOCK_SPARK_SCHEMA
        )


def _find_repeated_spans(
    texts: DataFrame, window: int, bucket_bytes: int, run_suffixes: int, fan_out: int
) -> DataFrame:
    anchor_selector, corpus_bytes = probe_corpus(texts, window)
    sc = texts.sparkSession.sparkContext
    num_buckets = max(corpus_bytes // bucket_bytes, 4 * sc.defaultParallelism)
    strides = [1]
    while strides[0] * fan_out < num_buckets:
        strides.insert(0, strides[0] * fan_out)
    first_stage, *later_stages = (
        _ShuffleStage(seed_length(window), num_buckets, stride) for stride in strides
    )

    blocks = _build_sorted_runs(
        texts, sc.broadcast(anchor_selector), first_stage, run_suffixes
    )
    for stage in later_stages:
        blocks = stage.forward(blocks)

    def extract_spans(bucket: pa.Table) -> pa.Table:
        run, resolved_spans = _merge_blocks(bucket)
        spans = np.concatenate([resolved_spans, _find_repeated_windows(run, window)])
        return pa.table(dict(zip(_SPAN_COLUMNS, spans.T)))

    schema = ", ".join(f"{name} long" for name in _SPAN_COLUMNS)
    return blocks.groupBy("bucket").applyInArrow(extract_spans, schema)


def _build_sorted_runs(
    texts: DataFrame,
    anchor_selector: Broadcast,
    stage: _ShuffleStage,
    run_suffixes: int,
) -> DataFrame:
    def iter_segments(batches: Batches) -> Iterator[tuple[bytes, list, np.ndarray]]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in slice_by_bytes(batch["content"])
        ):
            data, offsets = flatten_binary_array(chunk["content"])
            doc_keys = np.column_stack([chunk["doc_id"], chunk["digest"]])
            for segments in anchor_selector.value.stretches(data, offsets):
                doc_indices = segments[:, 0]
                anchors = segments[:, 2]
                locations = np.column_stack(
                    [doc_keys[doc_indices], anchors - offsets[doc_indices]]
                )
                yield data, segments[:, 1:].tolist(), locations

    def sort_run(
        suffixes: list, left_contexts: list, locations: list[np.ndarray]
    ) -> pa.RecordBatch:
        rows, updated_locations, resolved_spans = _resolve_duplicates(
            suffixes, left_contexts, np.concatenate(locations)
        )
        rows.sort(key=suffixes.__getitem__)
        return stage.blocks(
            rows, suffixes, left_contexts, updated_locations, resolved_spans
        )

    def sort_in_runs(batches: Batches) -> Batches:
        suffixes, left_contexts, locations = [], [], []
        for data, segments, segment_locations in iter_segments(batches):
            suffixes += [data[anchor:end] for _, anchor, end in segments]
            left_contexts += [data[start:anchor] for start, anchor, _ in segments]
            locations.append(segment_locations)
            if len(suffixes) >= run_suffixes:
                yield sort_run(suffixes, left_contexts, locations)
                suffixes, left_contexts, locations = [], [], []
        if suffixes:
            yield sort_run(suffixes, left_contexts, locations)

    # Input order determines which duplicate is the representative. Sort to make it deterministic,
    # so a retried task writes exactly the same blocks that other tasks have already read.
    return map_batches(
        texts.sortWithinPartitions("doc_id", "digest"),
        sort_in_runs,
        _BLOCK_SPARK_SCHEMA,
    )


def _resolve_duplicates(
    suffixes: list[bytes], left_contexts: list[bytes], locations: np.ndarray
) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Return each distinct segment's first row, the updated locations and all duplicate spans."""
    first_rows: dict[tuple[bytes, bytes], int] = {}
    first_indices = np.fromiter(
        map(first_rows.setdefault, zip(suffixes, left_contexts), count()), np.int64
    )
    doc_keys = locations[:, :2]
    anchors = locations[:, 2]
    has_duplicate = np.bincount(first_indices)[first_indices] > 1
    left_lengths, suffix_lengths = (
        np.fromiter(map(len, strings), np.int64)
        for strings in (left_contexts, suffixes)
    )
    spans = np.column_stack(
        [doc_keys, anchors - left_lengths, anchors + suffix_lengths]
    )
    locations = np.column_stack([doc_keys, np.where(has_duplicate, _RESOLVED, anchors)])
    return (
        list(first_rows.values()),
        locations,
        _merge_adjacent_spans(spans[has_duplicate & (anchors != _RESOLVED)]),
    )


def _merge_adjacent_spans(spans: np.ndarray) -> np.ndarray:
    """Merge each span into the previous one if it extends it without a gap in the same text."""
    previous, current = spans[:-1], spans[1:]
    same_text = (previous[:, :2] == current[:, :2]).all(axis=1)
    is_ordered = (previous[:, 2:] <= current[:, 2:]).all(axis=1)
    extends_previous = same_text & is_ordered & (current[:, 2] <= previous[:, 3])
    is_start, is_end = np.ones((2, len(spans)), bool)
    is_start[1:] = is_end[:-1] = ~extends_previous
    return np.column_stack([spans[is_start, :3], spans[is_end, 3]])


def _merge_blocks(blocks: pa.Table) -> tuple[Run, np.ndarray]:
    """Return the merged run and the resolved spans, independent of block arrival order."""
    blocks = blocks.sort_by(
        [(name, "ascending") for name in ("numbers", "strings", "settled")]
    )
    encoded_runs = blocks.select(["size", "numbers", "strings"]).to_pylist()
    resolved_spans = np.frombuffer(b"".join(blocks["settled"].to_pylist()), np.int64)
    return merge(
        [Run.decode(**block) for block in encoded_runs]
    ), resolved_spans.reshape(-1, len(_SPAN_COLUMNS))


def _find_repeated_windows(run: Run, window: int) -> np.ndarray:
    """Return the span covered by the repeated windows anchored at each suffix.

    Two windows that start ``offset`` bytes before their anchors are equal if their suffixes lie
    in one LCP interval with values of at least ``window - offset``, and their left contexts end in
    the same ``offset`` bytes. Sorting the reversed left contexts makes the second condition an
    interval check too, so suffixes are grouped without pairwise comparisons.
    """
    seed_bytes = seed_length(window)
    lcps = np.array(run.lcps)
    rows = np.flatnonzero(np.maximum(lcps, np.append(lcps[1:], 0)) >= seed_bytes)
    lcps, locations = lcps[rows], run.places[rows]
    reversed_contexts = [run.leads[row][::-1] for row in rows.tolist()]
    context_order = sorted(range(len(rows)), key=reversed_contexts.__getitem__)
    context_lcps = np.array(
        compute_lcp_array([reversed_contexts[row] for row in context_order])
    )
    context_rank = np.argsort(context_order)

    min_offsets = np.full(len(rows), window)
    max_offsets = np.full(len(rows), -1)
    for offset in range(window - seed_bytes + 1):
        intervals = np.cumsum(lcps < window - offset)
        group_ids = (
            intervals * (len(rows) + 1) + np.cumsum(context_lcps < offset)[context_rank]
        )
        order = np.argsort(group_ids, kind="stable")
        duplicate_indices = np.flatnonzero(np.diff(group_ids[order]) == 0)
        repeated = order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
        min_offsets[repeated], max_offsets[repeated] = (
            np.minimum(min_offsets[repeated], offset),
            offset,
        )

    anchors = locations[:, 2]
    spans = np.column_stack(
        [locations[:, :2], anchors - max_offsets, anchors - min_offsets + window]
    )
    return spans[(max_offsets >= 0) & (anchors != _RESOLVED)]


def _remove_spans(content: Column, packed_spans: Column) -> Column:
    """Return the merged ``spans``, the ``kept`` bytes and, for invalid UTF-8, the ``mended`` text."""
    span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
    result_type = pa.struct(
        {"spans": pa.list_(span_type), "kept": pa.binary(), "mended": pa.string()}
    )

    def remove_from_text(data: bytes | None, packed: list[int] | None) -> tuple:
        if data is None:
            return [], None, None
        spans: list[tuple[int, int]] = []
        for start, end in (divmod(packed_span, _MAX_BYTES) for packed_span in packed):
            if spans and start <= spans[-1][1]:
                spans[-1] = spans[-1][0], max(end, spans[-1][1])
            else:
                spans.append((start, end))
        gaps = zip(
            [0, *(end for _, end in spans)], [*(start for start, _ in spans), len(data)]
        )
        kept_bytes = b"".join(data[low:high] for low, high in gaps)
        text = kept_bytes.decode(errors="ignore")
        return spans, kept_bytes, text if len(text.encode()) < len(kept_bytes) else None

    def remove_from_batch(contents: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            [
                remove_from_text(data.as_py(), packed.as_py())
                for data, packed in zip(contents, span_lists)
            ],
            result_type,
        )

    schema = "spans array<struct<start: long, end: long>>, kept binary, mended string"
    return arrow_udf(remove_from_batch, schema)(content, packed_spans)
