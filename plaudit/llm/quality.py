"""A quality classifier that learns passage weights from document-level labels.

Executors extract passage features from a bounded sample of labelled documents, and a small
attention network is trained on them. Scoring reads every passage of every document with no shuffle.
"""

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.execution import create_small_dataframe
from plaudit.llm import attention
from plaudit.llm.attention import GatedAttention
from plaudit.llm.blocks import as_binary, sizes_to_offsets, text_bytes, text_sizes
from plaudit.llm.passages import NUM_FEATURES, passage_counts, passage_features
from plaudit.llm.steps import document_key, text_or_empty
from plaudit.storage.folders import Folder
from plaudit.storage.stored_table import StoredTable
from plaudit.storage.workspace import materialize, scratch_scope

log = logging.getLogger(__name__)

THRESHOLD = 0.7
MAX_TRAINING_DOCUMENTS = 5_000
MAX_TRAINING_PASSAGES = 40_000


@dataclass(frozen=True)
class QualityClassifier:
    """Scores document quality. With no training data, ``network`` is None and all scores are 1."""

    network: GatedAttention | None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_documents: int = MAX_TRAINING_DOCUMENTS,
        max_passages: int = MAX_TRAINING_PASSAGES,
        seed: int = 0,
    ) -> "QualityClassifier":
        """Train on text alone to predict each ``doc_id``'s ``quality`` in ``labels``.

        Whole documents are sampled in seeded hash order, up to ``max_documents`` and
        ``max_passages``. Duplicate rows count once. Null ids, labels other than 0 and 1, and
        documents with conflicting labels are ignored.
        """
        with scratch_scope():
            sample = _labelled_sample(docs, labels, max_documents, seed)
            training_docs = _limit_to_passage_budget(materialize(sample), max_passages)
            featurized = training_docs.select(
                "order", "label", F.arrow_udf(_extract_features, "binary")("text")
            )
            _, bag_labels, features = featurized.toArrow().sort_by("order").columns
        if not len(bag_labels):
            log.warning(
                "No document has a usable quality label, so all documents will pass"
            )
            return cls(None)
        data, offsets = text_bytes(features.combine_chunks())
        instances = data.view(np.float32).reshape(-1, NUM_FEATURES)
        bag_sizes = np.diff(offsets) // instances[0].nbytes
        return cls(attention.train(instances, bag_sizes, bag_labels.to_numpy(), seed))

    def transform(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add ``score``, ``predicted`` and per-passage ``attention`` weights to each row.

        ``predicted`` is 1 when the score is at least ``threshold``. Null text is scored as empty
        text (one empty passage), and long texts are not truncated. Duplicate rows get the same
        score. Empty input gives empty output. Other columns are preserved unless an output column
        has the same name.
        """
        network = self.network

        def score_batch(texts: pa.Array) -> pa.Array:
            counts = passage_counts(text_sizes(texts))
            if network is None:
                scores = np.ones(len(counts))
                weights = 1 / counts.repeat(counts)
            else:
                passage_outputs = [
                    network.judge(block) for block in passage_features(texts)
                ]
                scores, weights = attention.attention_pool(
                    np.concatenate(passage_outputs), counts
                )
            weight_lists = pa.ListArray.from_arrays(sizes_to_offsets(counts), weights)
            return pa.StructArray.from_arrays(
                [scores, weight_lists], ["score", "attention"]
            )

        prediction = F.arrow_udf(score_batch, "score double, attention array<double>")(
            "text"
        )
        return docs.withColumns(
            {
                "score": prediction["score"],
                "predicted": (prediction["score"] >= threshold).cast("int"),
                "attention": prediction["attention"],
            }
        )

    def keep_good(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score at least ``threshold``, with only their original columns."""
        scored = self.transform(
            docs.select(F.struct("*").alias("row"), "text"), threshold
        )
        return scored.filter(F.col("predicted") == 1).select("row.*")

    def save(self, folder: Folder) -> None:
        """Save the weights as a table with one row per layer."""
        layers = [] if self.network is None else self.network._asdict().items()
        rows = [
            (name, list(layer.shape), layer.ravel().tolist()) for name, layer in layers
        ]
        schema = "layer string, shape array<int>, weights array<double>"
        StoredTable(folder).replace(create_small_dataframe(folder.spark, rows, schema))

    @classmethod
    def load(cls, folder: Folder) -> "QualityClassifier":
        rows = StoredTable(folder).read().collect()
        layers = {name: np.reshape(weights, shape) for name, shape, weights in rows}
        return cls(GatedAttention(**layers) if layers else None)


def _labelled_sample(
    docs: DataFrame, labels: DataFrame, max_documents: int, seed: int
) -> DataFrame:
    """Sample up to ``max_documents`` labelled documents as ``order``, ``label`` and ``text``."""
    sampled_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .filter(F.col("label").isin(0, 1))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64(F.lit(seed), "doc_id"))
        .limit(max_documents)
    )
    sort_key = F.xxhash64(F.lit(seed), document_key()).alias("order")
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    sample = labelled_docs.select(
        sort_key, "label", text_or_empty().alias("text")
    ).distinct()
    return sample.repartition(docs.sparkSession.sparkContext.defaultParallelism)


def _limit_to_passage_budget(sample: DataFrame, max_passages: int) -> DataFrame:
    """Select documents greedily in sample order, skipping any that exceed the remaining budget."""
    sizes = (
        sample.select("order", F.octet_length("text"))
        .orderBy("order")
        .limit(max_passages)
    )
    sort_keys, lengths = sizes.toArrow().columns
    selected = []
    for sort_key, count in zip(
        sort_keys.to_pylist(), passage_counts(lengths.to_numpy())
    ):
        if count <= max_passages:
            max_passages -= count
            selected.append((sort_key,))
    return sample.join(
        F.broadcast(
            create_small_dataframe(sample.sparkSession, selected, "order long")
        ),
        "order",
    )


def _extract_features(texts: pa.Array) -> pa.Array:
    """Return each text's passage features, serialized as 32-bit floats."""
    features = np.concatenate(list(passage_features(texts)))
    offsets = sizes_to_offsets(passage_counts(text_sizes(texts)) * NUM_FEATURES)
    return as_binary(features.ravel(), offsets).cast(pa.binary())
