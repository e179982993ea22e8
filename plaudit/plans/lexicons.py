"""Evaluate the lexicons and the part-of-speech tagger, and train replacements."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plaudit.execution import ensure_min_partitions
from plaudit.functions.tagging import WORD_CLASSES
from plaudit.functions.text import extract_words
from plaudit.models.tagger import LearnedTagger
from plaudit.models.valences import MIN_REVIEWS, as_lexicon, learn_valences
from plaudit.models.vocabulary import count_terms
from plaudit.operators.sampling import with_split
from plaudit.plans.common import (
    held_out,
    read_reviews,
    load_rule_tagger,
    write_and_reload,
    read_or_build_table,
)
from plaudit.sources.tables import read_table
from plaudit.storage.workspace import materialize, output_folder


def lexicon_gaps(spark: SparkSession, data_dir: str, *, top: int = 500) -> DataFrame:
    """List the most frequent words missing from the tag lexicon, for its maintainer to review."""
    reviews = read_reviews(spark, data_dir, "review_text").distinct()
    frequency_order = [F.desc("occurrences"), "word"]
    missing_words = (
        count_terms(reviews.select(extract_words("review_text").alias("terms")))
        .withColumnsRenamed({"term": "word", "doc_freq": "reviews"})
        .filter(F.col("word").isNotNull())
        .join(read_table(spark, data_dir, "tag_lexicon"), "word", "left_anti")
        .orderBy(frequency_order)
        .limit(top)
        # The window is unpartitioned, but the preceding limit bounds its input.
        .withColumn("position", F.row_number().over(Window.orderBy(frequency_order)))
    )
    sentiment_lexicon = read_table(spark, data_dir, "sentiment_lexicon")
    return missing_words.join(
        sentiment_lexicon.withColumn("listed", F.lit(True)), "word", "left"
    ).select(
        "word",
        "position",
        "occurrences",
        "reviews",
        F.col("listed").isNotNull().alias("in_sentiment_lexicon"),
    )


def tagger_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rule-based tagger's confusion matrix on labelled sentences."""
    sentences = ensure_min_partitions(
        read_table(spark, data_dir, "tagged_sentences")
    ).select(
        F.filter("tokens", lambda token: token["word"].isNotNull()).alias("tokens")
    )
    tokens = sentences.select(
        "tokens", F.posexplode("tokens").alias("pos", "token")
    ).select(
        F.col("token.tag").alias("true_tag"),
        F.lower("token.word").alias("word"),
        F.lower(F.get("tokens", F.col("pos") - 1)["word"]).alias("previous"),
    )
    return (
        load_rule_tagger(spark, data_dir)
        .tag(
            tokens.filter(F.col("true_tag").isNotNull()),
            "word",
            "previous",
            "predicted_tag",
        )
        .groupBy("true_tag", "predicted_tag")
        .agg(F.count("*").alias("tokens"))
        .withColumn(
            "share",
            F.col("tokens") / F.sum("tokens").over(Window.partitionBy("true_tag")),
        )
    )


def train_pos_tagger(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Train a tagger on 70% of the labelled sentences, save it, and tag the held-out sentences."""
    sentences = _split_sentences(spark, data_dir)
    model_folder = output_folder(spark, output_dir) / "tagger"
    LearnedTagger.fit(sentences.filter("is_train")).save(model_folder)

    test_df = held_out(sentences)
    predicted_tags = LearnedTagger.load(model_folder).tag(
        test_df, "sentence_id", F.col("tokens.word")
    )
    true_tags = test_df.select(
        "sentence_id", F.posexplode("tokens.tag").alias("pos", "true_tag")
    )
    return predicted_tags.join(true_tags, ["sentence_id", "pos"]).select(
        "sentence_id", "pos", "word", "true_tag", F.col("tag").alias("predicted_tag")
    )


def learned_pos_counts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Count each review's distinct words by word class, using the learned tagger.

    Uses the ``tagger`` saved in ``output_dir``, training it first if it is missing.
    """
    model_folder = output_folder(spark, output_dir) / "tagger"
    train_df = _split_sentences(spark, data_dir).filter("is_train")
    tagger = LearnedTagger(
        read_or_build_table(model_folder, lambda: LearnedTagger.fit(train_df).votes)
    )

    reviews = read_reviews(spark, data_dir, "review_text").distinct()
    # Shuffle words with a numeric key instead of the long id. Materializing keeps the key stable.
    surrogate_key = F.monotonically_increasing_id().alias("review")
    tokenized = reviews.select(
        surrogate_key, "review_id", extract_words("review_text").alias("words")
    )
    sentences = ensure_min_partitions(materialize(tokenized))
    # Each word takes the class of its last occurrence, so counts aggregate before the shuffle.
    class_counts = (
        F.count_if(F.col("tag").startswith(prefix)).alias(name)
        for name, prefix in WORD_CLASSES.items()
    )
    tagged = tagger.tag(sentences, "review", F.col("words"), last_only=True)
    reviews_with_counts = sentences.join(
        tagged.groupBy("review").agg(*class_counts), "review", "left"
    )
    return reviews_with_counts.select(
        "review_id",
        *(F.zeroifnull(name).cast("int").alias(name) for name in WORD_CLASSES),
    )


def learn_word_valences(
    spark: SparkSession,
    data_dir: str,
    *,
    min_reviews: int = MIN_REVIEWS,
    output_dir: str | None = None,
) -> DataFrame:
    """Learn word valences from star ratings and return them alongside the lexicon's valences.

    The learned valences are written to ``learned_lexicon``, which can serve as a sentiment lexicon.
    """
    reviews = read_reviews(spark, data_dir, "stars", "review_text")
    learned_valences = materialize(learn_valences(reviews, min_reviews))
    write_and_reload(
        output_folder(spark, output_dir) / "learned_lexicon",
        as_lexicon(learned_valences),
    )
    lexicon_valences = read_table(spark, data_dir, "sentiment_lexicon").select(
        "word", F.col("valence").alias("lexicon_valence")
    )
    comparison = learned_valences.join(lexicon_valences, "word", "left")
    return comparison.select("word", "reviews", "lexicon_valence", "valence")


def _split_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_split(
        ensure_min_partitions(read_table(spark, data_dir, "tagged_sentences")),
        "sentence_id",
    )
