"""A positional inverted index of a corpus, with phrase and proximity search.

The index is partitioned by document: each task indexes its own texts, one segment at a time. The
build therefore needs no shuffle, and every postings list is bounded by the segment size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.execution import broadcast_if_small
from plaudit.llm.blocks import run_starts, slice_by_size, text_sizes
from plaudit.llm.postings import Segment, build_inverted_index
from plaudit.llm.steps import DOCUMENT_TYPE, ascii_lower, document_key, self_contained
from plaudit.operators.skew import SaltedJoin
from plaudit.storage.folders import Folder
from plaudit.storage.versions import current_folder, new_version
from plaudit.storage.workspace import materialize

SEGMENT_BYTES = 8 << 20
BLOCK_PHRASES = 100_000

_POSTINGS_SCHEMA = f"segment long, term string, frequency int, gaps array<int>, texts array<{DOCUMENT_TYPE}>"
_MATCHES_SCHEMA = (
    f"document {DOCUMENT_TYPE}, phrase_id string, length int, starts array<int>"
)
# Dictionary encoding does not help: gaps are small and terms are nearly unique within a page.
_WRITE_OPTIONS = {"parquet.writer.version": "v2", "parquet.enable.dictionary": "false"}


def index_terms(text: Column) -> Column:
    """Tokenize text into index terms: ASCII-lowercased runs of letters, digits and non-ASCII."""
    return F.regexp_extract_all(
        ascii_lower(text), F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), 0
    )


@dataclass(frozen=True)
class PositionalIndex:
    """An index with one ``postings`` row per ``segment`` and ``term``.

    ``gaps`` holds the term's delta-encoded positions. Each segment also has a metadata row with a
    null term, which stores its document keys in ``texts`` and their word counts in ``gaps``.
    """

    postings: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, folder: Folder, segment_bytes: int = SEGMENT_BYTES
    ) -> "PositionalIndex":
        """Index every word of every row and write the index as a new version of ``folder``."""

        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            segment_ids = count(TaskContext.get().partitionId() << 32)
            for batch in batches:
                for block in slice_by_size(text_sizes(batch["text"]), segment_bytes):
                    yield _build_segment_postings(next(segment_ids), batch[block])

        postings = docs.select(document_key(), "text").mapInArrow(
            index_partition, _POSTINGS_SCHEMA
        )
        with new_version(folder) as target:
            postings.write.options(**_WRITE_OPTIONS).parquet(target.path)
        return cls.load(folder)

    @classmethod
    def load(cls, folder: Folder) -> "PositionalIndex":
        return cls(
            folder.spark.read.schema(_POSTINGS_SCHEMA).parquet(
                current_folder(folder).path
            )
        )

    def documents(self) -> DataFrame:
        """Return each indexed ``document`` with its ``n_words``."""
        entries = F.inline(F.arrays_zip("texts", "gaps")).alias("document", "n_words")
        return self.postings.filter(F.col("term").isNull()).select(entries).distinct()

    def search(
        self, phrases: DataFrame, slop: int = 0, block_phrases: int = BLOCK_PHRASES
    ) -> DataFrame:
        """Find each phrase's ``terms`` and return the ``starts`` by ``document`` and ``phrase_id``.

        A match starts at the phrase's first term, and each later term must be within ``slop`` words
        of its expected position in the same document. Phrases may share an id; a row holds matches
        of one ``length``, and a document may have several rows for one id. Each task processes one
        segment and at most roughly ``block_phrases`` phrases.
        """
        return _search(self.postings, phrases, slop, block_phrases)


@self_contained
def _search(
    postings: DataFrame, phrases: DataFrame, slop: int, block_phrases: int
) -> DataFrame:
    phrase = F.struct(F.col("phrase_id").cast("string").alias("phrase_id"), "terms")
    phrases = materialize(phrases.select(phrase.alias("phrase")).distinct())
    num_blocks = max(math.ceil(phrases.count() / block_phrases), 1)
    phrase_terms = phrases.select(
        "phrase",
        F.pmod(F.xxhash64("phrase"), F.lit(num_blocks)).alias("block"),
        F.posexplode("phrase.terms").alias("offset", "term"),
    )
    query_terms = materialize(
        phrase_terms.groupBy("term").agg(F.collect_set("block").alias("blocks"))
    )
    term_postings = materialize(
        postings.drop("texts").join(broadcast_if_small(query_terms), "term")
    )

    frequencies = term_postings.groupBy("term").agg(
        F.sum("frequency").alias("frequency")
    )
    plans = (
        SaltedJoin(phrase_terms, "term", spread_by=["phrase"])
        .join(frequencies)
        .groupBy("phrase", "block")
        .agg(
            F.array_sort(F.collect_list(F.struct("frequency", "offset", "term"))).alias(
                "plan"
            )
        )
        .select(
            "phrase.phrase_id", "block", "plan", F.col("plan")[0]["term"].alias("term")
        )
    )
    # Route each phrase only to the segments that contain its rarest term.
    probes = SaltedJoin(materialize(plans), "term", spread_by=["plan"]).join(
        term_postings.select("term", "segment"), "inner"
    )

    segment_metadata = postings.filter(F.col("term").isNull()).withColumn(
        "blocks", F.sequence(F.lit(0).cast("long"), F.lit(num_blocks - 1))
    )
    index_rows = segment_metadata.unionByName(
        term_postings, allowMissingColumns=True
    ).select("segment", F.explode("blocks").alias("block"), "term", "gaps", "texts")

    def search_group(group: pa.Table) -> pa.Table:
        return _search_segment(group, slop)

    search_input = index_rows.unionByName(probes.drop("term"), allowMissingColumns=True)
    return search_input.groupBy("segment", "block").applyInArrow(
        search_group, _MATCHES_SCHEMA
    )


def _build_segment_postings(segment_id: int, docs: pa.RecordBatch) -> pa.RecordBatch:
    terms, gaps = build_inverted_index(docs["text"])
    list_offsets = np.append(np.zeros(len(terms), int), len(docs))
    doc_keys = pa.ListArray.from_arrays(list_offsets, docs["document"])
    columns = (
        np.full(len(terms), segment_id),
        terms,
        gaps.value_lengths(),
        gaps,
        doc_keys,
    )
    return pa.record_batch(
        list(columns), ["segment", "term", "frequency", "gaps", "texts"]
    )


def _search_segment(group: pa.Table, slop: int) -> pa.Table:
    """Search one segment. ``group`` holds its postings, its metadata row and the phrase plans."""

    def select_non_null(column: str, other_column: str) -> tuple[pa.Array, ...]:
        rows = group.select([column, other_column]).filter(group[column].is_valid())
        return tuple(values.combine_chunks() for values in rows.columns)

    doc_keys, word_counts = (
        lists.flatten() for lists in select_non_null("texts", "gaps")
    )
    segment = Segment(*select_non_null("term", "gaps"), word_counts.to_numpy())
    plans, phrase_ids = select_non_null("plan", "phrase_id")
    lengths = plans.value_lengths()
    id_codes = (
        phrase_ids.dictionary_encode("encode").indices.to_numpy().astype(np.int64)
    )
    id_length_codes = np.unique(
        id_codes << 32 | lengths.to_numpy(), return_inverse=True
    )[1]

    def build_match_table(
        phrase_idx: np.ndarray, doc_idx: np.ndarray, starts: np.ndarray
    ) -> pa.Table:
        group_keys = id_length_codes[phrase_idx] << 32 | doc_idx
        order = np.lexsort([starts, group_keys])
        group_offsets = run_starts(group_keys[order])
        phrase_idx = phrase_idx[order[group_offsets]]
        doc_idx = doc_idx[order[group_offsets]]
        start_lists = pa.ListArray.from_arrays(
            np.append(group_offsets, len(order)), starts[order].astype("i4")
        )
        columns = [
            doc_keys.take(doc_idx),
            phrase_ids.take(phrase_idx),
            lengths.take(phrase_idx),
            start_lists,
        ]
        return pa.table(columns, ["document", "phrase_id", "length", "starts"])

    empty_table = build_match_table(*np.zeros((3, 0), int))
    return pa.concat_tables(
        [
            empty_table,
            *(build_match_table(*matches) for matches in segment.search(plans, slop)),
        ]
    )
