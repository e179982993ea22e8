"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the input table directory.
All stages accept empty input, and all but the last return the same columns they receive. Text is
never truncated. Extra columns are passed through regardless of name, and nulls are preserved in
every column.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.execution import ensure_min_partitions
from plaudit.llm.decontamination import drop_contaminated
from plaudit.llm.line_dedup import drop_repeated_lines
from plaudit.llm.packing import pack_documents
from plaudit.llm.quality import QualityClassifier
from plaudit.llm.simhash import drop_near_duplicates
from plaudit.llm.tables import read_table, training_labels
from plaudit.storage.workspace import materialize, scratch_folder, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the ``labels`` table.

    Null text is scored as empty text, and duplicate rows get the same result. If there are no
    labels, all documents are kept.
    """
    return QualityClassifier.fit(docs, training_labels(spark, sf_dir)).keep_good(
        ensure_min_partitions(docs)
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines seen in earlier documents from each ``text`` and update ``n_chars``.

    All rows are kept, even if their text becomes empty. Rows with no lines removed are unchanged.
    """
    deduped_df = drop_repeated_lines(
        ensure_min_partitions(docs).select(F.struct("*").alias("row"), "doc_id", "text")
    )
    updated_row = F.col("row").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        length = F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", length)
    row = F.when(F.col("n_dropped") > 0, updated_row).otherwise(F.col("row"))
    return deduped_df.select(row.alias("row")).select("row.*")


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster. Null and blank texts form a single cluster."""
    return drop_near_duplicates(
        ensure_min_partitions(docs), shingle_words=3, max_distance=2
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the ``benchmark`` table. Texts with no words are kept."""
    return drop_contaminated(
        ensure_min_partitions(docs), read_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents as segments of 2,048-token sequences. Null or empty text yields one token."""
    return pack_documents(ensure_min_partitions(docs)).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_near_copies),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed segments.

    Each stage's output is materialized as Parquet in a scratch directory, which is deleted once
    the next stage completes.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_dir = None
    for _, stage in STAGES:
        stage_dir = scratch_folder(spark)
        with scratch_scope():
            docs = materialize(stage(spark, docs, sf_dir), stage_dir)
        if previous_dir is not None:
            previous_dir.remove()
        previous_dir = stage_dir
    return docs
