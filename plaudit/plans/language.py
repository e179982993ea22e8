"""Text processing stages that turn review text into the sentiment model's features."""

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.execution import ensure_min_partitions
from plaudit.functions import text
from plaudit.functions.sentiment_rules import CoreRules, FullRules
from plaudit.models.trainers import MAX_CATEGORIES, build_category_indexer
from plaudit.operators.linguistics import (
    FEATURES,
    SentimentScorer,
    measure_texts,
    build_phrase_rules,
)
from plaudit.plans import common
from plaudit.plans.common import read_reviews
from plaudit.sources.tables import read_table
from plaudit.storage.workspace import output_folder


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip punctuation and digits from the text of every row."""
    reviews = read_reviews(spark, data_dir, "review_text")
    return reviews.select("review_id", text.clean("review_text").alias("cleaned_text"))


def tokenize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each row's cleaned text, count the tokens and build the normalized text."""
    return (
        read_reviews(spark, data_dir, "review_text")
        .select("review_id", text.clean_tokens("review_text").alias("tokens"))
        .withColumns({"num": F.size("tokens"), "words": text.drop_empty("tokens")})
        .withColumn("normalized_text", text.join_words("words"))
    )


def pos_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a part-of-speech tag to every word of every review."""
    reviews = read_reviews(spark, data_dir, "review_text").distinct()
    sentences = reviews.select(
        "review_id", text.extract_words("review_text").alias("words")
    )
    return common.load_rule_tagger(spark, data_dir).tag_sentences(sentences)


def pos_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each review's distinct adjectives, nouns, verbs and adverbs."""
    reviews = read_reviews(spark, data_dir, "review_text")
    return measure_texts(reviews, [common.load_rule_tagger(spark, data_dir)]).drop(
        "num"
    )


def sentiment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each review's sentiment from a lexicon, with boosters, negation and contrast."""
    return _compute_sentiment_scores(spark, data_dir, CoreRules())


def sentiment_scores_full_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score sentiment with additional rules for idioms, two-word dampeners, "never" and "least".

    Like all features, this uses the cleaned text, which has no capitals or exclamation marks.
    """
    return _compute_sentiment_scores(spark, data_dir, FullRules())


def score_colloquial_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the sentiment of mobile app reviews using site-specific idioms and dampeners.

    The phrases are read from the ``sentiment_phrases`` table and applied as in the full rules.
    """
    rules = build_phrase_rules(read_table(spark, data_dir, "sentiment_phrases"))
    scorer = SentimentScorer(read_table(spark, data_dir, "sentiment_lexicon"), rules)
    posts = ensure_min_partitions(
        read_table(spark, data_dir, "colloquial_reviews")
    ).select("post_id", "text")
    return measure_texts(posts, [scorer], "text").drop("num")


def sentiment_features(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Compute and write the sentiment model's nine features for every review."""
    reviews = read_reviews(
        spark, data_dir, "business_id", "user_id", "label", "review_text"
    )
    featurized = common.build_text_features(spark, data_dir).transform(reviews)
    assembled = featurized.withColumn(
        "features", F.array(*FEATURES).cast("array<double>")
    )
    return common.write_and_reload(
        output_folder(spark, output_dir) / "sentiment_features", assembled
    )


def index_categorical(
    spark: SparkSession, data_dir: str, *, max_categories: int = MAX_CATEGORIES
) -> DataFrame:
    """Encode features with low cardinality in the training set as category indices.

    The vector holds the nine features and the sign of the compound score. Values unseen in training
    get the index after the last category, which is 0 if the training set is empty.
    """
    reviews = read_reviews(spark, data_dir, "is_train", "review_text")
    # The vector must be dense: the indexer would never encode the zeros of a sparse vector.
    feature_array = F.array(*FEATURES, F.signum("sentiment_compound"))
    prepared = common.sentiment_trainer(spark, data_dir).prepare(reviews)
    vectors = prepared.withColumn("features", array_to_vector(feature_array))
    train_df = vectors.filter("is_train")
    if train_df.isEmpty():
        indexed = F.array_repeat(F.lit(0.0), F.size(feature_array))
    else:
        vectors = (
            build_category_indexer(max_categories).fit(train_df).transform(vectors)
        )
        indexed = vector_to_array("indexed_features")
    return vectors.select("review_id", "is_train", indexed.alias("indexed_features"))


def _compute_sentiment_scores(
    spark: SparkSession, data_dir: str, rules: CoreRules
) -> DataFrame:
    scorer = SentimentScorer(read_table(spark, data_dir, "sentiment_lexicon"), rules)
    return measure_texts(read_reviews(spark, data_dir, "review_text"), [scorer]).drop(
        "num"
    )
