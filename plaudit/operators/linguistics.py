"""Part-of-speech (POS) tags, word-class counts and sentiment scores computed with lexicon joins.

Context words are read from each text's token array as it is exploded, so no window is needed.
With broadcast lexicons, tokenization, joins and partial aggregation run in one codegen stage, and
the only shuffle moves one narrow row per text.
"""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.execution import is_broadcastable
from plaudit.functions import sentiment, tagging
from plaudit.functions.sentiment_rules import (
    CoreRules,
    FullRules,
    context,
    context_column_name,
)
from plaudit.functions.text import clean_tokens, drop_empty
from plaudit.operators.skew import SaltedJoin
from plaudit.storage.workspace import materialize

FEATURES = ("num", *sentiment.SCORES, *tagging.WORD_CLASSES)
MAX_PHRASES = 10_000

_ROLES = ("valence", "booster", "negator")


class Measure(Protocol):
    """Interface for features that ``measure_texts`` aggregates over the words of a text."""

    def per_text(self, texts: DataFrame) -> DataFrame:
        """Add text-level columns derived from the full ``_words`` array."""

    def per_place(self, position: Column) -> dict[str, Column]:
        """Return the columns to extract at each token position before the arrays are dropped."""

    def look_up(self, tokens_df: DataFrame) -> tuple[DataFrame, Column]:
        """Join the lexicon and return the result with a predicate that keeps all relevant rows."""

    def totals(self, num_copies: Column) -> dict[str, Column]:
        """Return the output aggregates for a text that occurs ``num_copies`` times in the input."""


def measure_texts(
    texts: DataFrame, measures: Sequence[Measure], text_col: str = "review_text"
) -> DataFrame:
    """Replace the text column with its token count, ``num``, and each measure's output columns.

    The other columns form the grouping key, so they must be small and uniquely identify the text.
    Duplicates collapse to one row: totals are divided by the number of copies, which avoids
    shuffling the texts to deduplicate them.
    """
    key_cols = texts.drop(text_col).columns
    tokenized_texts = texts.select(
        *key_cols, clean_tokens(text_col).alias("_tokens")
    ).select(
        *key_cols, F.size("_tokens").alias("num"), drop_empty("_tokens").alias("_words")
    )
    for measure in measures:
        tokenized_texts = measure.per_text(tokenized_texts)

    position = F.col("_place")
    token_exprs = [
        column
        for measure in measures
        for column in _alias_columns(measure.per_place(position))
    ]
    tokens_df = tokenized_texts.select(
        "*", F.posexplode_outer("_words").alias("_place", "_word")
    ).select(
        *key_cols,
        "num",
        (F.zeroifnull(position) == 0).alias("_starts_text"),
        *token_exprs,
    )
    keep_row = F.col("_starts_text")
    for measure in measures:
        tokens_df, is_relevant = measure.look_up(tokens_df)
        keep_row |= is_relevant

    num_copies = F.count_if("_starts_text")
    agg_exprs = [
        column
        for measure in measures
        for column in _alias_columns(measure.totals(num_copies))
    ]
    return tokens_df.filter(keep_row).groupBy(*key_cols, "num").agg(*agg_exprs)


def build_phrase_rules(phrases: DataFrame) -> FullRules:
    """Build ``FullRules`` from the idioms and dampeners in a ``(phrase, valence, booster)`` table.

    The rules match idioms of any length and two-word dampeners. Single-character words are dropped,
    as they are in texts. Phrases are inlined in the query plan, so a table with more than
    ``MAX_PHRASES`` rows raises ``ValueError``.
    """
    value_cols = (
        F.col(name).cast(sentiment.LEXICON_TYPE) for name in ("valence", "booster")
    )
    rows = (
        phrases.dropna(subset="phrase")
        .select("phrase", *value_cols)
        .take(MAX_PHRASES + 1)
    )
    if len(rows) > MAX_PHRASES:
        raise ValueError(f"A phrase list may have {MAX_PHRASES} rows at most")
    entries = [
        (_drop_single_char_words(row.phrase), row)
        for row in sorted(rows, key=lambda row: row.phrase)
    ]
    return FullRules(
        {
            phrase: row.valence
            for phrase, row in entries
            if phrase and row.valence is not None
        },
        {
            phrase: row.booster
            for phrase, row in entries
            if phrase and row.booster is not None
        },
    )


class WordTable:
    """A lexicon lookup table with one row per ``word``."""

    def __init__(self, entries: DataFrame):
        self._entries = entries
        self._is_small = is_broadcastable(entries)

    def look_up(
        self, df: DataFrame, word: Column, output_cols: Sequence[str]
    ) -> DataFrame:
        """Left-join the lexicon's values as ``output_cols``. Null or unmatched words get nulls.

        If the table is too large to broadcast, rows with a null word bypass the join and frequent
        words are salted.
        """
        entries = self._entries.toDF("_listed", *output_cols)
        if self._is_small:
            return df.join(F.broadcast(entries), word == F.col("_listed"), "left").drop(
                "_listed"
            )
        keyed_df = materialize(df.withColumn("_listed", word))
        salted_join = SaltedJoin(
            keyed_df.filter(F.col("_listed").isNotNull()), "_listed", df.columns
        )
        null_key_df = keyed_df.filter(F.col("_listed").isNull())
        return (
            salted_join.join(entries)
            .unionByName(null_key_df, allowMissingColumns=True)
            .drop("_listed")
        )


class SentimentScorer:
    """Computes the four sentiment scores from a ``(word, valence, booster, negator)`` lexicon.

    Single-character words are ignored, even as context.
    """

    def __init__(self, lexicon: DataFrame, rules: CoreRules | None = None):
        self.lexicon = lexicon
        self._rules = rules or CoreRules()
        value_cols = {
            name: F.nullifzero(F.col(name).cast(sentiment.LEXICON_TYPE))
            for name in ("valence", "booster")
        }
        self._entries = WordTable(
            lexicon.select("word", *_ROLES).withColumns(value_cols)
        )

    def per_text(self, texts: DataFrame) -> DataFrame:
        scorable_words = F.filter("_words", lambda word: F.length(word) > 1)
        contrast_position = (
            F.nullifzero(F.array_position("_scorable", sentiment.CONTRAST_WORD)) - 1
        )
        return texts.withColumn("_scorable", scorable_words).withColumn(
            "_contrast", contrast_position
        )

    def per_place(self, position: Column) -> dict[str, Column]:
        context_words = {
            context_column_name("word", offset): F.get("_scorable", position + offset)
            for offset in self._rules.offsets
        }
        return context_words | {
            "_after_contrast": position - F.col("_contrast"),
            "_size": F.size("_scorable"),
        }

    def look_up(self, tokens_df: DataFrame) -> tuple[DataFrame, Column]:
        is_opinion = context("valence", 0).isNotNull()
        tokens_df = self._join(tokens_df, 0, context("word", 0))
        # Only opinion words need context. Other rows get a null join key, which skips the lookup.
        for distance in sentiment.BOOSTER_DECAY:
            tokens_df = self._join(
                tokens_df, -distance, F.when(is_opinion, context("word", -distance))
            )

        valence = context("valence", 0)
        for distance in sentiment.BOOSTER_DECAY:
            can_modify = context("valence", -distance).isNull()
            booster = F.when(can_modify, context("booster", -distance))
            tokens_df = tokens_df.withColumn(
                "_valence", sentiment.apply_booster(valence, booster, distance)
            )
            factor = F.when(can_modify, self._rules.factor(distance))
            valence = sentiment.scale_valence(F.col("_valence"), factor)
        tokens_df = tokens_df.withColumn("_valence", self._rules.finish(valence))
        contrast_factor = sentiment.contrast_factor(F.col("_after_contrast"))
        weighted_valence = sentiment.scale_valence(F.col("_valence"), contrast_factor)
        return tokens_df.withColumn("_valence", weighted_valence), is_opinion

    def totals(self, num_copies: Column) -> dict[str, Column]:
        return sentiment.scores(F.col("_valence"), F.max("_size"), num_copies)

    def _join(self, tokens_df: DataFrame, offset: int, word: Column) -> DataFrame:
        return self._entries.look_up(
            tokens_df, word, [context_column_name(role, offset) for role in _ROLES]
        )


class RuleTagger:
    """POS-tags lowercase words using a ``(word, tag)`` lexicon, suffixes and the previous word.

    As a ``Measure``, it counts distinct words per word class, using the tag of each word's last
    occurrence.
    """

    def __init__(self, lexicon: DataFrame):
        self.lexicon = lexicon
        self._entries = WordTable(lexicon.select("word", "tag"))

    def tag(
        self,
        tokens_df: DataFrame,
        word_col: str,
        previous_col: str,
        output_col: str = "tag",
    ) -> DataFrame:
        """Add a POS tag column based on each row's word and previous word."""
        initial_tag = F.coalesce("_tag", tagging.guess_tag(F.col(word_col)))
        tagged_df = self._entries.look_up(
            tokens_df, F.col(word_col), ["_tag"]
        ).withColumn("_tag", initial_tag)
        # Suffix-based tags never trigger a correction, so the previous word only needs a lookup.
        previous_if_ambiguous = F.when(
            F.col("_tag").isin(*tagging.AMBIGUOUS_TAGS), F.col(previous_col)
        )
        context_df = self._entries.look_up(
            tagged_df, previous_if_ambiguous, ["_previous_tag"]
        )
        corrected_tag = tagging.correct_tag(F.col("_tag"), F.col("_previous_tag"))
        return context_df.select(*tokens_df.columns, corrected_tag.alias(output_col))

    def tag_sentences(
        self, sentences: DataFrame, words_col: str = "words"
    ) -> DataFrame:
        """Explode an array of words into one row per word, with ``pos``, ``word`` and ``tag``."""
        tokens_df = sentences.select(
            "*", F.posexplode_outer(words_col).alias("pos", "word")
        )
        tokens_df = tokens_df.withColumn(
            "_previous", F.get(words_col, F.col("pos") - 1)
        ).drop(words_col)
        return self.tag(tokens_df.dropna(subset="pos"), "word", "_previous").drop(
            "_previous"
        )

    def per_text(self, texts: DataFrame) -> DataFrame:
        num_words = F.size("_words")
        positions = F.slice(F.sequence(F.lit(0), num_words), 1, num_words)
        occurrences = F.arrays_zip(
            F.col("_words").alias("word"), positions.alias("place")
        )
        return texts.withColumn("_by_word", F.sort_array(occurrences))

    def per_place(self, position: Column) -> dict[str, Column]:
        occurrence = F.get("_by_word", position)
        next_occurrence = F.get("_by_word", position + 1)
        return {
            "_last_use": F.nullif(occurrence["word"], next_occurrence["word"]),
            "_before_last_use": F.get("_words", occurrence["place"] - 1),
        }

    def look_up(self, tokens_df: DataFrame) -> tuple[DataFrame, Column]:
        tagged_df = self.tag(tokens_df, "_last_use", "_before_last_use", "_last_tag")
        # Articles, pronouns etc. are in no counted word class, so the aggregation can skip them.
        is_counted = F.substring("_last_tag", 1, 2).isin(*tagging.WORD_CLASSES.values())
        return tagged_df, F.col("_last_use").isNotNull() & is_counted

    def totals(self, num_copies: Column) -> dict[str, Column]:
        return {
            name: (F.count_if(F.col("_last_tag").startswith(prefix)) / num_copies).cast(
                "int"
            )
            for name, prefix in tagging.WORD_CLASSES.items()
        }


def _drop_single_char_words(phrase: str) -> str:
    return " ".join(word for word in phrase.split() if len(word) > 1)


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
