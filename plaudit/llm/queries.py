"""Queries that run each corpus operator on a full table and return a compact report.

Reports contain counts and digests instead of text, so that two runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.execution import ensure_min_partitions
from plaudit.llm.decontamination import with_contamination
from plaudit.llm.line_dedup import drop_repeated_lines
from plaudit.llm.neighbours import nearest_neighbours
from plaudit.llm.packing import pack_documents
from plaudit.llm.quality import QualityClassifier
from plaudit.llm.secret_scan import PATTERNS, with_secret_spans
from plaudit.llm.sharding import write_shards
from plaudit.llm.simhash import with_near_duplicates
from plaudit.llm.steps import text_or_empty
from plaudit.llm.substring_dedup import remove_repeated_substrings
from plaudit.llm.tables import is_held_out, read_table, training_labels
from plaudit.llm.url_filter import ALLOW, BLOCK, apply_url_rules, create_rule_table
from plaudit.storage.workspace import output_folder, scratch_folder

URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)
QUERY_ID_MODULUS = 100


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality and flag those held out from training."""
    docs = read_table(spark, data_dir, "documents")
    scored = QualityClassifier.fit(docs, training_labels(spark, data_dir)).transform(
        ensure_min_partitions(docs)
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens and report each chunk's position."""
    chunks = pack_documents(_read_documents(spark, data_dir))
    return chunks.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def shard_documents(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Shuffle all documents into eight shards balanced by row count and report the rows written."""
    folder = (
        scratch_folder(spark)
        if output_dir is None
        else output_folder(spark, output_dir)
    )
    return write_shards(read_table(spark, data_dir, "documents"), folder).select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias(
        "fingerprint"
    )
    grouped = with_near_duplicates(_read_documents(spark, data_dir))
    return grouped.select("doc_id", fingerprint_hex, "component_id")


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secret spans, with counts and a digest of the known-pattern matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    return with_secret_spans(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        F.sha2(format_spans(filter_spans(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def find_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each id divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings.filter(F.col("vec_id") % QUERY_ID_MODULUS == 0), embeddings
    )


def dedup_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicated 400-byte substrings and report removal counts per document."""
    num_bytes = F.octet_length(text_or_empty()).cast("long")
    return remove_repeated_substrings(_read_documents(spark, data_dir)).select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by ``URL_RULES``, directly or through its aliases."""
    classified = apply_url_rules(
        read_table(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )
    return classified.select("page_id", "host", "path", "rule", "verdict", "alias_rule")


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep each duplicate line only in its first document and report drop counts per document."""
    kept_sha256 = F.sha2(F.coalesce("kept_text", F.lit("")), 256).alias("kept_sha256")
    deduplicated = drop_repeated_lines(_read_documents(spark, data_dir))
    return deduplicated.select("doc_id", "n_lines", "n_dropped", kept_sha256)


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram from a benchmark item."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return with_contamination(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(read_table(spark, data_dir, "documents"))
