"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002).

Texts are read once and never shuffled. Only distinct fingerprints are compared, so a group of
exact duplicates costs the same as a single document.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.llm.blocks import (
    sizes_to_offsets,
    concat_ranges,
    slice_by_size,
    split_words,
    text_sizes,
)
from plaudit.llm.components import connected_components
from plaudit.llm.hamming_join import hamming_links
from plaudit.llm.steps import (
    document_key,
    self_contained,
    unique_column_name,
    join_document_results,
)
from plaudit.operators.skew import SaltedJoin
from plaudit.storage.workspace import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_HASH_SEED = 42
_BLOCK_BYTES = 1 << 20
_BLOCK_SHINGLES = 1 << 18


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash as the strict bitwise majority of the word shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text with too few words forms a
    single shingle. Null or blank text has fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        blocks = slice_by_size(text_sizes(texts) + 256, _BLOCK_BYTES)
        return pa.array(
            np.concatenate(
                [_compute_simhashes(texts[block], shingle_words) for block in blocks]
            )
        )

    return F.arrow_udf(fingerprint_batch, "long")(text)


def with_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Add ``fingerprint`` and ``component_id``, the smallest id in the row's connected component.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits. Null and
    blank texts share one fingerprint. Documents with a null id are linked as usual, and a component
    with only null ids gets a null ``component_id``. Texts are not truncated, and duplicate rows get
    the same result. Empty input yields empty output. Other columns are preserved unless an output
    column has the same name.
    """
    components = _assign_components(docs, shingle_words, max_distance)
    output_cols = "fingerprint", "component_id"
    return join_document_results(
        docs, components, lambda result: {name: result[name] for name in output_cols}
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per component: the one with the smallest id, even if it is duplicated."""
    join_key = unique_column_name(docs, "_document")
    representatives = _assign_components(docs, shingle_words, max_distance).filter(
        "is_first"
    )
    representative_keys = representatives.select(F.col("document").alias(join_key))
    deduplicated = docs.withColumn(join_key, document_key()).join(
        representative_keys, join_key, "left_semi"
    )
    if not representatives.filter(F.col("rows") > 1).isEmpty():
        deduplicated = deduplicated.dropDuplicates([join_key])
    return deduplicated.drop(join_key)


@self_contained
def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return one row per document with its component. ``is_first`` marks the representative."""
    fingerprints = materialize(
        docs.groupBy(
            document_key(), fingerprint("text", shingle_words).alias("fingerprint")
        ).agg(F.count("*").alias("rows"))
    )
    components = connected_components(hamming_links(fingerprints, max_distance))
    members = materialize(
        SaltedJoin(fingerprints, "fingerprint", spread_by=["document"])
        .join(components.withColumnRenamed("node", "fingerprint"))
        .withColumn("component", F.coalesce("component", "fingerprint"))
    )
    sort_key = F.struct(F.col("document.doc_id").isNull(), "document")
    representatives = members.groupBy("component").agg(
        F.min(sort_key)["document"].alias("first")
    )
    return (
        SaltedJoin(members, "component", spread_by=["document"])
        .join(representatives, "inner")
        .select(
            "document",
            "fingerprint",
            "rows",
            F.col("first.doc_id").alias("component_id"),
            (F.col("first") == F.col("document")).alias("is_first"),
        )
    )


def _compute_simhashes(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words, word_counts = split_words(pc.ascii_lower(texts))
    word_offsets = sizes_to_offsets(word_counts)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    all_starts = concat_ranges(word_offsets[:-1], shingle_counts)
    all_text_indices = np.arange(len(texts)).repeat(shingle_counts)

    byte_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    )
    bit_counts = np.zeros((len(texts), 8, 8))
    for block_start in range(0, len(all_starts), _BLOCK_SHINGLES):
        block = slice(block_start, block_start + _BLOCK_SHINGLES)
        starts = all_starts[block]
        text_indices = all_text_indices[block]
        lengths = np.minimum(word_counts[text_indices], shingle_words)
        word_lists = pa.ListArray.from_arrays(
            sizes_to_offsets(lengths), words.take(concat_ranges(starts, lengths))
        )
        shingles = pc.binary_join(word_lists, pa.scalar(" ", words.type)).cast(
            pa.binary()
        )
        hash_iter = map(
            xxhash.xxh64_intdigest, shingles.to_numpy(False), repeat(_HASH_SEED)
        )
        hashes = np.fromiter(hash_iter, "<u8", len(starts))
        # Counting byte values takes one eighth as many steps as counting individual bits.
        for byte_index, byte_values in enumerate(
            hashes.view(np.uint8).reshape(-1, 8).T
        ):
            byte_counts = np.bincount(
                text_indices * 256 + byte_values, minlength=256 * len(texts)
            )
            bit_counts[:, byte_index] += (
                byte_counts.reshape(-1, 256).astype(float) @ byte_bits
            )
    majority = 2 * bit_counts.reshape(-1, 64) > shingle_counts[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
