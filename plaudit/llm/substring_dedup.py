"""Exact substring deduplication: remove long repeated byte sequences using suffix arrays.

A corpus-wide suffix array would not fit on one machine, and arbitrary sharding would miss
cross-shard matches. Texts are therefore split into chunks that are sharded by content (see
``anchors``), so all occurrences of a substring land in one shard, whose suffix array finds them.

Only chunk hashes are shuffled until an anchor is known to occur more than once, and identical
chunks are sent to their shard once, with a count. Chunks whose anchor is too frequent for one shard
are split again using longer anchors, up to the full window, so shards stay small under any skew.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.llm.anchors import chunk_texts
from plaudit.llm.blocks import (
    sizes_to_offsets,
    run_bounds,
    slice_by_size,
    text_bytes,
    text_sizes,
)
from plaudit.llm.steps import (
    document_key,
    self_contained,
    text_or_empty,
    join_document_results,
)
from plaudit.llm.suffix_array import permuted_lcp_array, suffix_array
from plaudit.operators.skew import SaltedJoin
from plaudit.storage.workspace import materialize

WINDOW_BYTES = 400
SHARD_BYTES = 1 << 20

_SPANS_TYPE = "array<struct<start: int, end: int>>"


def remove_repeated_substrings(
    docs: DataFrame, window: int = WINDOW_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Add ``removed_spans`` (duplicate UTF-8 byte ranges) and ``kept_bytes`` (the remainder).

    A byte is removed if it lies in a ``window``-byte substring that also occurs elsewhere, in the
    same row or another. All occurrences are removed, so a duplicate row loses all its windows. Spans
    are maximal and end-exclusive, and may split a multibyte character. Null text is treated as
    empty, texts shorter than the window are unchanged, and long texts are not truncated. Empty input
    yields empty output. Other columns are preserved unless an output column has the same name.
    """
    content = text_or_empty().cast("binary")
    texts = docs.select(
        document_key().alias("source"),
        F.lit(1).alias("copies"),
        content.alias("content"),
    )
    anchor_sizes = sorted({max(window // 3, 1), window - window // 12, window})
    duplicate_spans = _find_duplicate_spans(
        texts, window, anchor_sizes, shard_bytes
    ).toDF("document", "spans")

    def build_columns(result: Column) -> dict[str, Column]:
        # Avoid sending texts without duplicate spans to the UDF.
        affected_content = F.when(result.isNotNull(), content)
        cleaned = F.arrow_udf(_remove_spans, f"kept binary, spans {_SPANS_TYPE}")(
            affected_content, result["spans"]
        )
        return {
            "removed_spans": F.coalesce(cleaned["spans"], F.array()),
            "kept_bytes": F.coalesce(cleaned["kept"], content),
        }

    return join_document_results(docs, duplicate_spans, build_columns)


def find_duplicate_spans_in_shard(
    chunks: pa.RecordBatch, window: int
) -> pa.RecordBatch:
    """Return the ``spans`` covered by repeated windows in each chunk, keyed by ``digest``.

    Suffixes that start with the same window are adjacent in the suffix array, with a common prefix
    of at least ``window`` bytes. Each suffix is weighted by its chunk's ``copies``, or by zero if
    its window crosses the chunk boundary.
    """
    data, offsets = text_bytes(chunks["content"])
    suffixes = suffix_array(data)
    group_starts = np.flatnonzero(permuted_lcp_array(data, suffixes)[suffixes] < window)

    sizes = np.diff(offsets)
    copies = np.minimum(chunks["copies"].to_numpy(), 2).astype(np.int32)
    run_lengths = np.column_stack([sizes - window + 1, np.full(len(sizes), window - 1)])
    weights = (
        np.column_stack([copies, np.zeros_like(copies)])
        .ravel()
        .repeat(run_lengths.ravel())
    )
    is_repeated = np.empty(len(data), bool)
    occurrences = np.add.reduceat(weights[suffixes], group_starts)
    is_repeated[suffixes] = (occurrences > 1).repeat(
        np.diff(group_starts, append=len(data))
    )

    # Label each chunk differently so that runs of windows never cross a chunk boundary.
    labels = np.arange(1, len(sizes) + 1, dtype=np.int32).repeat(sizes)
    labels *= is_repeated & (weights > 0)
    runs = run_bounds(labels)
    is_duplicate_run = labels[runs[:-1]] > 0
    starts = runs[:-1][is_duplicate_run]
    stops = runs[1:][is_duplicate_run]
    chunk_indices = labels[starts] - 1
    bounds = np.array([starts, stops + window - 1]) - offsets[chunk_indices]
    spans = pa.StructArray.from_arrays(list(bounds.astype(np.int32)), ["start", "end"])
    list_offsets = run_bounds(chunk_indices)
    digests = chunks["digest"].take(chunk_indices[list_offsets[:-1]])
    return pa.record_batch(
        {"digest": digests, "spans": pa.ListArray.from_arrays(list_offsets, spans)}
    )


@self_contained
def _find_duplicate_spans(
    texts: DataFrame, window: int, anchor_sizes: Sequence[int], shard_bytes: int
) -> DataFrame:
    """Return the ``spans`` covered by repeated windows in each ``source``. Spans may overlap."""
    anchor_bytes, *larger_anchor_sizes = anchor_sizes
    candidates = _candidates(texts, window, anchor_bytes)
    chunks = materialize(_deduplicate_chunks(candidates, texts))

    is_hot_anchor = F.lit(bool(larger_anchor_sizes)) & (
        F.col("anchor_bytes") > shard_bytes
    )
    chunk_spans = _search_shards(chunks.filter(~is_hot_anchor), window, shard_bytes)
    if not (hot_chunks := chunks.filter(is_hot_anchor)).isEmpty():
        hot_chunks = hot_chunks.select(
            F.col("digest").alias("source"), "copies", "content"
        )
        chunk_spans = chunk_spans.union(
            _find_duplicate_spans(hot_chunks, window, larger_anchor_sizes, shard_bytes)
        )

    def to_source_offsets(span: Column) -> Column:
        return F.struct(
            *((F.col("start") + span[field]).alias(field) for field in ("start", "end"))
        )

    return (
        SaltedJoin(candidates, "digest", spread_by=["source", "start"])
        .join(chunk_spans, "inner")
        .groupBy("source")
        .agg(
            F.flatten(F.collect_list(F.transform("spans", to_source_offsets))).alias(
                "spans"
            )
        )
    )


@self_contained
def _candidates(texts: DataFrame, window: int, anchor_bytes: int) -> DataFrame:
    """Return the locations of chunks whose anchor occurs more than once."""

    def locate_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if chunk_batches := list(
                chunk_texts(batch["content"], window, anchor_bytes)
            ):
                chunks = pa.concat_batches(chunk_batches)
                sources = batch.select(["source", "copies"]).take(chunks["row"])
                names = sources.column_names + chunks.column_names[1:]
                yield pa.record_batch(sources.columns + chunks.columns[1:], names)

    schema = texts.select("source", "copies").schema.toDDL()
    schema += ", start int, length int, anchor long, digest binary, recurs boolean"
    chunks = materialize(texts.mapInArrow(locate_chunks, schema))
    occurrences = F.sum(F.col("copies") + F.col("recurs").cast("int"))
    repeated_anchors = (
        chunks.groupBy("anchor")
        .agg(occurrences.alias("uses"))
        .filter(F.col("uses") > 1)
    )
    return (
        SaltedJoin(chunks, "anchor", spread_by=["source", "start"])
        .join(repeated_anchors.select("anchor"), "left_semi")
        .groupBy("anchor", "digest", "source", "start", "length")
        .agg(F.sum("copies").alias("copies"))
    )


def _deduplicate_chunks(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each distinct chunk's ``content`` and ``copies``, with the total bytes for its anchor."""
    distinct_chunks = materialize(
        candidates.groupBy("anchor", "digest", "length").agg(
            F.sum("copies").alias("copies"),
            F.min(F.struct("source", "start")).alias("first"),
        )
    )
    bytes_per_anchor = distinct_chunks.groupBy("anchor").agg(
        F.sum("length").alias("anchor_bytes")
    )
    chunk_metadata = F.struct(
        "anchor", "anchor_bytes", "digest", "copies", "first.start", "length"
    )
    chunks_by_source = (
        SaltedJoin(distinct_chunks, "anchor", spread_by=["digest"])
        .join(bytes_per_anchor, "inner")
        .groupBy("first.source")
        .agg(F.collect_list(chunk_metadata).alias("orders"))
    )
    sources = texts.select("source", "content").join(
        materialize(chunks_by_source), "source"
    )

    def extract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch["content"])
            chunks = pa.RecordBatch.from_struct_array(batch["orders"].flatten())
            base_offsets = offsets[:-1].repeat(batch["orders"].value_lengths())
            starts = base_offsets + chunks["start"].to_numpy()
            lengths = chunks["length"].to_numpy()
            for block in slice_by_size(lengths, SHARD_BYTES):
                byte_ranges = zip(starts[block].tolist(), lengths[block].tolist())
                contents = [
                    data[start : start + length].tobytes()
                    for start, length in byte_ranges
                ]
                yield chunks[block].append_column("content", pa.array(contents))

    schema = sources.select(F.inline("orders"), "content").schema
    return sources.dropDuplicates(["source"]).mapInArrow(extract_chunks, schema)


def _search_shards(chunks: DataFrame, window: int, shard_bytes: int) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_shards(batches, shard_bytes):
            yield find_duplicate_spans_in_shard(shard, window)

    # Suffix sorting costs far more than the shuffle, so avoid coalescing small partitions.
    num_partitions = int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        chunks.select("anchor", "digest", "copies", "content")
        .repartition(num_partitions, "anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(search_partition, f"digest binary, spans {_SPANS_TYPE}")
    )


def _iter_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup chunks sorted by anchor into shards, never splitting an anchor across shards."""
    pending = []
    for batch in batches:
        chunks = pa.concat_batches([*pending, batch])
        bounds = run_bounds(chunks["anchor"].to_numpy())
        sizes = np.diff(sizes_to_offsets(text_sizes(chunks["content"]))[bounds])
        blocks = slice_by_size(sizes, shard_bytes)
        shards = [chunks[bounds[block.start] : bounds[block.stop]] for block in blocks]
        yield from shards[:-1]
        pending = shards[-1:]
    yield from pending


def _remove_spans(contents: pa.Array, span_lists: pa.Array) -> pa.Array:
    """Merge each text's spans and concatenate the bytes outside them. Null spans yield null."""

    def merge_and_remove(content: bytes, spans: list[dict]) -> dict:
        merged: list[list[int]] = []
        for start, end in sorted((span["start"], span["end"]) for span in spans):
            if merged and start <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], end)
            else:
                merged.append([start, end])
        bounds = [0, *(bound for span in merged for bound in span), len(content)]
        kept_bytes = b"".join(
            content[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )
        return {"kept": kept_bytes, "spans": list(map(tuple, merged))}

    rows = zip(contents.to_pylist(), span_lists.to_pylist())
    result_type = pa.struct({"kept": pa.binary(), "spans": span_lists.type})
    return pa.array(
        [spans and merge_and_remove(content, spans) for content, spans in rows],
        result_type,
    )
