"""Learn word valences from review star ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.functions.text import extract_words

MIN_REVIEWS = 20
MAX_VALENCE = 4

_PRIOR_REVIEWS = 20
_VALENCE_PER_STAR = 6


def learn_valences(reviews_df: DataFrame, min_reviews: int = MIN_REVIEWS) -> DataFrame:
    """Estimate the ``valence`` of each ``word`` found in at least ``min_reviews`` rated reviews.

    A word's lift is the mean rating of its reviews minus the global mean, shrunk towards zero for
    rare words. The lift is scaled into the lexicon's range with tanh, so that a third of a star
    gives roughly the valence of a typical opinion word.
    """
    rated_df = reviews_df.filter(F.col("stars").isNotNull())
    global_mean = (
        rated_df.select("review_id", "stars").distinct().agg(F.avg("stars")).first()[0]
    )
    total_deviation = F.col("stars") - F.col("reviews") * F.lit(global_mean)
    lift = total_deviation / (F.col("reviews") + _PRIOR_REVIEWS)
    valence = MAX_VALENCE * F.tanh(lift * _VALENCE_PER_STAR / MAX_VALENCE)
    return (
        rated_df.select("review_id", "stars", "review_text")
        .distinct()
        .select(
            "stars",
            F.explode(F.array_distinct(extract_words("review_text"))).alias("word"),
        )
        .groupBy("word")
        .agg(F.count("*").alias("reviews"), F.sum("stars").alias("stars"))
        .filter(F.col("reviews") >= min_reviews)
        .select("word", "reviews", F.round(valence, 4).alias("valence"))
    )


def as_lexicon(valences_df: DataFrame) -> DataFrame:
    """Convert learned valences to the sentiment lexicon schema."""
    booster = F.lit(None).cast("double").alias("booster")
    return valences_df.select("word", "valence", booster, F.lit(False).alias("negator"))
