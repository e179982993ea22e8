"""Pack documents into training sequences using online sum-of-squares bin packing.

The algorithm is from Csirik, Johnson, Kenyon, Orlin, Shor and Weber, "On the Sum-of-Squares
Algorithm for Bin Packing" (2006). Documents are tokenized before the shuffle and hash-partitioned
into lanes, which also mixes their sources. Each lane is packed as a stream, keeping only its
partially filled windows in memory.
"""

import math
import os
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from plaudit.llm.blocks import as_binary, sizes_to_offsets, slice_by_size, text_sizes
from plaudit.llm.steps import with_random_key
from plaudit.llm.tokens import TextEncoder

WINDOW = 2048
END_ID = 1
MAX_PADDING = 0.005
LANE_DOCUMENTS = 8192
TOKENIZER_FILE = "word_bpe_49k.json"

_PIECES_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, "
    "offset long"
)
_TEXT_BLOCK_BYTES = 4 << 20
_BATCH_PIECES = 2048


class Piece(NamedTuple):
    """A contiguous slice of a document's token ``ids``, beginning at offset ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        tail = self._replace(start=self.start + length, ids=self.ids[length:])
        return self._replace(ids=self.ids[:length]), tail


class OpenWindows:
    """A lane's partially filled windows. ``counts[level]`` is the number with ``level`` tokens."""

    def __init__(self, window: int):
        self.window = window
        self.counts = np.zeros(window + 1, np.int32)
        self._by_level: dict[int, list[list[Piece]]] = defaultdict(list)

    def best_level(self, size: int) -> int:
        """Return the fill level where adding ``size`` tokens minimizes the sum of squared counts.

        Level 0 opens a new window. Empty and full windows are not counted, and ties go to the
        higher level.
        """
        candidate_counts = self.counts[: self.window - size + 1]
        levels = np.append(np.flatnonzero(candidate_counts)[::-1], 0)
        new_levels = levels + size
        cost_increase = np.where(
            new_levels < self.window, 2 * self.counts[new_levels] + 1, 0
        )
        cost_decrease = np.where(levels > 0, 2 * self.counts[levels] - 1, 0)
        return int(levels[np.argmin(cost_increase - cost_decrease)])

    def place(self, piece: Piece) -> list[Piece] | None:
        """Add a piece to the best window. Return that window if it is now full, otherwise None."""
        level = self.best_level(len(piece.ids))
        pieces = []
        if level:
            self.counts[level] -= 1
            pieces = self._by_level[level].pop()
        pieces.append(piece)
        level += len(piece.ids)
        if level == self.window:
            return pieces
        self.counts[level] += 1
        self._by_level[level].append(pieces)
        return None

    def close(self, padding_budget: float) -> Iterator[list[Piece]]:
        """Flush the open windows, yielding the fullest unchanged while ``padding_budget`` allows.

        The remaining pieces are concatenated and split at window boundaries, so at most one more
        window needs padding.
        """
        merged, remaining_capacity = [], self.window
        for level in sorted(self._by_level, reverse=True):
            for pieces in self._by_level[level]:
                padding_budget -= self.window - level
                if padding_budget >= 0:
                    yield pieces
                    continue
                for piece in pieces:
                    if len(piece.ids) >= remaining_capacity:
                        head, piece = piece.cut(remaining_capacity)
                        yield [*merged, head]
                        merged, remaining_capacity = [], self.window
                    if len(piece.ids):
                        merged.append(piece)
                        remaining_capacity -= len(piece.ids)
        if merged:
            yield merged


def pack_lane(
    documents: Iterable[Piece], window: int, max_padding: float
) -> Iterator[list[Piece]]:
    """Pack a stream of whole documents into windows, yielding each as soon as it is full."""
    open_windows = OpenWindows(window)
    total_tokens = 0
    for piece in documents:
        total_tokens += piece.doc_tokens
        while len(piece.ids) > window:
            head, piece = piece.cut(window)
            yield [head]
        if full_window := open_windows.place(piece):
            yield full_window
    yield from open_windows.close(max_padding * total_tokens)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    window: int = WINDOW,
    end_id: int = END_ID,
    max_padding: float = MAX_PADDING,
    lane_documents: int = LANE_DOCUMENTS,
    seed: int = 0,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its position in a sequence.

    Each text is tokenized and terminated with the EOS token ``end_id``; ``doc_tokens`` is the total
    token count. A piece's ``ids`` hold ``length`` tokens beginning at ``start``, as little-endian
    unsigned 32-bit integers, placed at ``offset`` in sequence ``sequence_id``. A document is split
    if it is longer than ``window``, or at the end of its lane if the padding ratio would otherwise
    exceed ``max_padding``.

    Null and empty texts produce only the EOS token. Every row is packed, including duplicates and
    rows with a null id, and other columns are ignored. With unique ids, the result is independent
    of partitioning. The tokenizer is loaded from a ``tokenizers`` file, by default in the
    ``TOKENIZER_DIR`` directory. Empty input gives empty output.
    """
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE)
    tokenizer_json = path.read_text(encoding="utf-8")
    # Shuffle token ids in the narrowest dtype that can hold them.
    id_dtype = np.min_scalar_type(
        max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    )
    num_lanes = max(math.ceil(docs.count() / lane_documents), 1)
    schema = to_arrow_schema(StructType.fromDDL(_PIECES_SCHEMA))

    def iter_piece_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for lane, group in groupby(
            _iter_lane_documents(batches, id_dtype), itemgetter(0)
        ):
            windows = pack_lane(map(itemgetter(1), group), window, max_padding)
            for window_index, pieces in enumerate(windows):
                sequence_id = window_index * num_lanes + lane
                offset = 0
                for doc_id, doc_tokens, start, ids in pieces:
                    id_bytes = ids.astype("<u4").tobytes()
                    yield doc_id, start, len(
                        ids
                    ), id_bytes, doc_tokens, sequence_id, offset
                    offset += len(ids)

    def pack_lanes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = iter_piece_rows(batches)
        while rows := list(islice(pieces, _BATCH_PIECES)):
            yield pa.record_batch(
                [list(column) for column in zip(*rows)], schema=schema
            )

    tokenize_udf = _make_encoder(docs.sparkSession, tokenizer_json, end_id, id_dtype)
    return (
        with_random_key(docs.select(F.col("doc_id").cast("long"), "text"), seed)
        .select("draw", "record.doc_id", tokenize_udf("record.text").alias("ids"))
        .withColumn("lane", F.pmod("draw", F.lit(num_lanes)))
        .repartition("lane")
        .sortWithinPartitions("lane", "draw", "doc_id")
        .mapInArrow(pack_lanes, _PIECES_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, window: int = WINDOW, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with its token ``ids`` and its pieces' start ``offsets``.

    A sequence is padded to ``window`` unless its length is a power of two.
    """

    def assemble(group: pa.Table) -> pa.Table:
        group = group.sort_by("offset")
        ids = np.frombuffer(b"".join(group["ids"].to_pylist()), "<u4")
        if len(ids) & (len(ids) - 1):
            ids = np.pad(ids, (0, window - len(ids)), constant_values=pad_id)
        columns = {
            "ids": [ids.astype(np.int64)],
            "offsets": [group["offset"].to_numpy()],
        }
        return pa.table({"sequence_id": group["sequence_id"][:1]} | columns)

    by_sequence = pieces.select("sequence_id", "offset", "ids").groupBy("sequence_id")
    schema = "sequence_id long, ids array<long>, offsets array<long>"
    return by_sequence.applyInArrow(assemble, schema)


def _make_encoder(
    spark: SparkSession, tokenizer_json: str, end_id: int, id_dtype: np.dtype
) -> Callable[[str], Column]:
    """Build a UDF that tokenizes each text, appends ``end_id`` and returns the ids as bytes."""
    # Workers reuse a broadcast value across tasks, which preserves the encoder's word cache.
    broadcast_state = spark.sparkContext.broadcast({"definition": tokenizer_json})

    def tokenize(texts: pa.Array) -> pa.Array:
        state = broadcast_state.value
        if "encoder" not in state:
            state["encoder"] = TextEncoder(state["definition"])
        chunks = []
        for block in slice_by_size(text_sizes(texts), _TEXT_BLOCK_BYTES):
            ids, counts = state["encoder"].encode(texts[block])
            ids_with_eos = np.insert(ids.astype(id_dtype), np.cumsum(counts), end_id)
            chunks.append(as_binary(ids_with_eos, sizes_to_offsets(counts + 1)))
        return pa.concat_arrays(chunks).cast(pa.binary())

    return F.arrow_udf(tokenize, "binary")


def _iter_lane_documents(
    batches: Iterator[pa.RecordBatch], id_dtype: np.dtype
) -> Iterator[tuple[int, Piece]]:
    for batch in batches:
        columns = (batch[name].to_pylist() for name in ("lane", "doc_id", "ids"))
        for lane, doc_id, id_bytes in zip(*columns):
            ids = np.frombuffer(id_bytes, id_dtype)
            yield lane, Piece(doc_id, len(ids), 0, ids)
