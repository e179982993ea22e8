"""Stop word removal, vocabulary fitting, TF-IDF and term reports for the topic pipeline.

Terms are tokenized from raw text, so they include punctuation and can be the empty string.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plaudit.functions.text import raw_tokens
from plaudit.models.vocabulary import VOCAB_SIZE, Vocabulary
from plaudit.operators.skew import get_num_salt_buckets
from plaudit.plans import common
from plaudit.plans.common import read_reviews, stop_words
from plaudit.storage.workspace import output_folder

# A HyperLogLog sketch of 2^15 registers has a standard error of about 0.6%.
_SKETCH_LOG_REGISTERS = 15


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each review's raw text, remove stop words, and count how many were removed."""
    tokenized = read_reviews(spark, data_dir, "review_text").select(
        "review_id", raw_tokens("review_text").alias("tokens")
    )
    return (
        stop_words(spark, data_dir)
        .with_terms(tokenized, F.col("tokens"))
        .select(
            "review_id", "terms", (F.size("tokens") - F.size("terms")).alias("removed")
        )
    )


def vocabulary(
    spark: SparkSession,
    data_dir: str,
    *,
    size: int = VOCAB_SIZE,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit and save the topic model's vocabulary, including inverse document frequencies."""
    documents = stop_words(spark, data_dir).documents(
        read_reviews(spark, data_dir, "review_text")
    )
    vocab_df = Vocabulary.fit(documents, size).to_frame(spark)
    return common.write_and_reload(
        output_folder(spark, output_dir) / "vocabulary", vocab_df
    )


def tf_idf(spark: SparkSession, data_dir: str, *, size: int = VOCAB_SIZE) -> DataFrame:
    """Compute the count and TF-IDF weight of the vocabulary terms in each review."""
    documents = common.read_documents(spark, data_dir)
    vocab = Vocabulary.fit(documents, size)
    weight = F.col("term_count") * F.col("idf")
    return vocab.describe(vocab.term_uses(documents)).select(
        "review_id", "term", "term_index", "term_count", weight.alias("weight")
    )


def term_usefulness(
    spark: SparkSession, data_dir: str, *, size: int = VOCAB_SIZE
) -> DataFrame:
    """Compare the mean votes of the reviews with and without each vocabulary term."""
    documents = common.read_documents(spark, data_dir, "label")
    vocab = Vocabulary.fit(documents, size)
    total_reviews, total_votes = documents.agg(F.count("label"), F.sum("label")).first()
    term_stats = (
        vocab.term_uses(common.filter_labelled(documents))
        .groupBy("term_index")
        .agg(F.count("*").alias("reviews"), F.sum("label").alias("votes"))
    )
    reviews = F.zeroifnull("reviews")
    votes = F.zeroifnull("votes")
    return (
        vocab.to_frame(spark)
        .join(F.broadcast(term_stats), "term_index", "left")
        .select(
            "term",
            reviews.alias("reviews"),
            F.try_divide(votes, reviews).alias("mean_with"),
            F.try_divide(F.lit(total_votes) - votes, total_reviews - reviews).alias(
                "mean_without"
            ),
        )
    )


def vocabulary_coverage(
    spark: SparkSession, data_dir: str, *, sizes: Sequence[int] = (150, 200, 250)
) -> DataFrame:
    """Report held-out token coverage and the number of uncovered reviews per vocabulary size."""
    reviews = common.filter_labelled(common.read_training_input(spark, data_dir))
    documents = stop_words(spark, data_dir).documents(reviews)
    vocab = Vocabulary.fit(documents.filter("is_train"), max(sizes))

    def aggregate_coverage(size: int) -> Column:
        in_vocab = F.filter("known", lambda term: term["term_index"] < size)
        known_count = F.aggregate(
            in_vocab, F.lit(0), lambda acc, term: acc + term["term_count"]
        )
        return F.struct(
            F.lit(size).alias("vocab_size"),
            F.zeroifnull(F.sum(F.size("terms"))).alias("occurrences"),
            F.zeroifnull(F.sum(known_count)).alias("known_occurrences"),
            F.count_if(known_count == 0).alias("uncovered_reviews"),
        )

    test_df = vocab.with_known_terms(common.held_out(documents))
    return test_df.agg(F.array(*map(aggregate_coverage, sizes)).alias("sizes")).select(
        F.inline("sizes")
    )


def business_keywords(spark: SparkSession, data_dir: str, *, top: int = 5) -> DataFrame:
    """Return the top terms for each business, ranked by total TF-IDF weight in its reviews."""
    documents = common.read_documents(spark, data_dir, "business_id")
    vocab = Vocabulary.fit(documents)
    term_counts = (
        vocab.term_uses(documents.filter(F.col("business_id").isNotNull()))
        .groupBy("business_id", "term_index")
        .agg(F.sum("term_count").alias("occurrences"))
    )
    # Each window partition has at most one row per vocabulary term, regardless of review count.
    rank_window = Window.partitionBy("business_id").orderBy(F.desc("weight"), "term")
    return (
        vocab.describe(term_counts)
        .filter(F.col("term") != "")
        .withColumn("weight", F.col("occurrences") * F.col("idf"))
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top)
        .select("business_id", "position", "term", "occurrences", "weight")
    )


def approx_distinct_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the yearly and cumulative distinct term counts using HyperLogLog."""
    reviews = read_reviews(spark, data_dir, "date", "review_text").filter(
        F.col("date").isNotNull()
    )
    # Terms are hashed first because the sketch would ignore the empty string.
    term_hash = F.when(F.col("term").isNotNull(), F.xxhash64("term"))
    yearly_sketches = (
        stop_words(spark, data_dir)
        .with_terms(reviews, F.array_distinct(raw_tokens("review_text")))
        .select(F.year("date").alias("year"), F.explode_outer("terms").alias("term"))
        .groupBy("year")
        .agg(F.hll_sketch_agg(term_hash, _SKETCH_LOG_REGISTERS).alias("sketch"))
    )
    # An unpartitioned window is safe here because there is only one sketch per year.
    cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy("year"))
    return yearly_sketches.select(
        "year",
        F.hll_sketch_estimate("sketch").alias("distinct_terms"),
        F.hll_sketch_estimate(cumulative_sketch).alias("distinct_terms_so_far"),
    )


def approx_frequent_terms(
    spark: SparkSession, data_dir: str, *, share: float = 0.001
) -> DataFrame:
    """Find terms with a relative frequency of at least ``share``, without shuffling raw terms.

    The frequent-items sketches are sized to bound the frequency error at ``share / 4``. The
    reporting threshold is ``0.75 * share``, so there are no false negatives.
    """
    max_tracked = math.ceil(16 / share)
    top_k = math.ceil(2 / share)
    reviews = read_reviews(spark, data_dir, "review_text")
    # Merge sketches in two stages so that no task receives one from every input split.
    # The second stage groups by a constant so that empty input produces no rows.
    merged = (
        stop_words(spark, data_dir)
        .with_terms(reviews, raw_tokens("review_text"))
        .select(F.explode_outer("terms").alias("term"))
        .dropna()
        .groupBy(F.spark_partition_id() % get_num_salt_buckets(reviews))
        .agg(
            F.expr(f"approx_top_k_accumulate(term, {max_tracked})").alias("sketch"),
            F.count("term").alias("total"),
        )
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
            F.sum("total").alias("total"),
        )
    )
    return (
        merged.select(
            F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})")), "total"
        )
        .filter(F.col("count") >= 0.75 * share * F.col("total"))
        .toDF("term", "occurrences", "total")
    )
