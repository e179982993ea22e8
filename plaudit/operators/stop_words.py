"""Tokenization and stop word removal for the topic model pipeline."""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.execution import create_small_dataframe
from plaudit.functions.text import raw_tokens
from plaudit.operators.skew import SaltedJoin
from plaudit.storage.workspace import materialize

INLINE_LIMIT = 10_000


class StopWords:
    """Removes tokens that appear in a ``(word)`` table.

    Lists of up to ``inline_limit`` words are inlined in the query plan as a set, which avoids a
    shuffle. Longer lists use an anti join.
    """

    def __init__(self, table: DataFrame, inline_limit: int = INLINE_LIMIT):
        self._table = table.select("word").dropna()
        words = [row["word"] for row in self._table.take(inline_limit + 1)]
        self._inline = words if len(words) <= inline_limit else None

    @classmethod
    def english(cls, spark: SparkSession) -> "StopWords":
        """Load Spark's default English stop words, for deployments without a custom list."""
        words = StopWordsRemover.loadDefaultStopWords("english")
        return cls(
            create_small_dataframe(spark, ([word] for word in words), "word string")
        )

    def with_terms(self, df: DataFrame, tokens: Column) -> DataFrame:
        """Add ``terms``: the tokens with stop words removed, preserving order and duplicates."""
        df = df.withColumn("_tokens", tokens)
        if self._inline is None:
            return self._with_terms_by_join(df).drop("_tokens")
        remover = StopWordsRemover(
            inputCol="_tokens",
            outputCol="terms",
            stopWords=self._inline,
            caseSensitive=True,
        )
        return remover.transform(df).drop("_tokens")

    def documents(self, reviews: DataFrame) -> DataFrame:
        """Deduplicate reviews and replace ``review_text`` with ``terms``."""
        return self.with_terms(reviews.distinct(), raw_tokens("review_text")).drop(
            "review_text"
        )

    def _with_terms_by_join(self, df: DataFrame) -> DataFrame:
        # Materialize so that the generated IDs stay stable across later task retries.
        texts = materialize(df.withColumn("_text", F.monotonically_increasing_id()))
        tokens_df = texts.select(
            "_text", F.posexplode("_tokens").alias("place", "word")
        )
        terms_df = (
            SaltedJoin(tokens_df, "word", spread_by=["_text"])
            .join(self._table, "left_anti")
            .groupBy("_text")
            .agg(
                F.sort_array(F.collect_list(F.struct("place", "word")))["word"].alias(
                    "terms"
                )
            )
        )
        joined_df = texts.join(terms_df, "_text", "left").drop("_text")
        return joined_df.withColumn("terms", F.coalesce("terms", F.array()))
