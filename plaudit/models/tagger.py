"""A count-based part-of-speech tagger trained on labelled sentences."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.functions.arrays import last_occurrences
from plaudit.functions.tagging import DEFAULT_TAG
from plaudit.operators.skew import SaltedJoin, join_lookup
from plaudit.storage.folders import Folder
from plaudit.storage.stored_table import StoredTable
from plaudit.storage.workspace import materialize

# Votes are scaled to integers so their sums don't depend on aggregation order.
_VOTE_SCALE = 1_000_000
_BIAS_FEATURE = "any"
_OWN_WORD, _OWN_WEIGHT = "word", 3.0
# Smoothing adds 1 to each feature's total, so this needs at least 19 occurrences with the same tag.
_UNAMBIGUOUS_THRESHOLD = 0.95

_CONTEXT_FIELDS = ("lower", "shape", "before", "after")
# The context fields used by each feature group.
_FEATURE_GROUPS = {
    "form": ("lower", "shape"),
    "lead": ("lower", "shape", "before"),
    "trail": ("lower", "after"),
}


@dataclass(frozen=True)
class LearnedTagger:
    """Tags words by a weighted vote of features such as the word, its suffixes and its neighbours.

    Each feature splits its vote according to its tag frequencies in the training data, with
    smoothing to down-weight rare features. ``votes`` stays a distributed DataFrame, with one row
    per feature (``cue``).

    Frequent words that almost always had the same tag in training are unambiguous and are tagged
    with a single lookup. For the rest, features are extracted once per distinct word or bigram.
    """

    votes: DataFrame

    @classmethod
    def fit(cls, sentences: DataFrame) -> "LearnedTagger":
        """Fit on ``tokens``, arrays of ``(word, tag)``. Untagged tokens only provide context."""
        tag = F.get("tokens", F.col("pos"))["tag"].alias("tag")
        labelled_df = _tokens(sentences, F.col("tokens.word"), tag).dropna(subset="tag")
        count_dfs = (
            labelled_df.groupBy(_feature_group_struct(group, F.col("context")), "tag")
            .count()
            .select("tag", "count", F.inline(_extract_features(group)))
            for group in _FEATURE_GROUPS
        )

        def compute_vote(_: Column, count: Column) -> Column:
            return (count / (F.col("total") + 1) * F.col("weight") * _VOTE_SCALE).cast(
                "int"
            )

        counts_by_tag = F.map_from_entries(F.collect_list(F.struct("tag", "count")))
        return cls(
            reduce(DataFrame.union, count_dfs)
            .groupBy("cue", "weight", "tag")
            .agg(F.sum("count").alias("count"))
            .groupBy("cue", "weight")
            .agg(counts_by_tag.alias("counts"), F.sum("count").alias("total"))
            .select("cue", F.transform_values("counts", compute_vote).alias("votes"))
        )

    def tag(
        self, sentences: DataFrame, key: str, words: Column, last_only: bool = False
    ) -> DataFrame:
        """Return ``key``, ``pos``, ``word`` and ``tag`` for each word. ``key`` must be unique.

        With ``last_only``, only the last occurrence of each word in a sentence is tagged. Earlier
        occurrences still provide context.
        """
        tokens_df = _tokens(sentences, words, F.col(key), last_only)
        tokens_df = tokens_df.withColumn("lower", F.lower("word"))
        joined_df = join_lookup(
            tokens_df, self._settled_words(), "lower", spread_by=[key, "pos"]
        )
        unambiguous_df = joined_df.filter(F.col("tag").isNotNull()).select(
            key, "pos", "word", "tag"
        )
        ambiguous_df = materialize(
            joined_df.filter(F.col("tag").isNull()).drop("lower", "tag")
        )

        tags_df = self._tag_contexts(
            materialize(ambiguous_df.select("context").distinct())
        )
        keyed_df = ambiguous_df.withColumn(
            "context", _build_join_key(F.col("context"), _CONTEXT_FIELDS)
        )
        predicted_df = SaltedJoin(keyed_df, "context", spread_by=[key, "pos"]).join(
            tags_df
        )
        return unambiguous_df.union(predicted_df.select(unambiguous_df.columns))

    def save(self, folder: Folder) -> None:
        StoredTable(folder).replace(self.votes)

    @classmethod
    def load(cls, folder: Folder) -> "LearnedTagger":
        return cls(StoredTable(folder).read())

    def _settled_words(self) -> DataFrame:
        """Return a lookup table from unambiguous lowercase words (``lower``) to their ``tag``."""
        prefix = f"{_OWN_WORD} "
        word = F.substr("cue", F.lit(len(prefix) + 1)).alias("lower")
        return (
            self.votes.filter(F.col("cue").startswith(prefix))
            .select(word, F.explode("votes").alias("tag", "vote"))
            .filter(
                F.col("vote") >= int(_UNAMBIGUOUS_THRESHOLD * _OWN_WEIGHT * _VOTE_SCALE)
            )
            .drop("vote")
        )

    def _tag_contexts(self, contexts: DataFrame) -> DataFrame:
        # The bias feature applies to every word, so it has a vote for every tag seen in training.
        bias_row = self.votes.filter(F.col("cue") == _BIAS_FEATURE).first()
        tags = sorted(bias_row["votes"]) if bias_row else [DEFAULT_TAG]
        vote_array = F.array(*(F.zeroifnull(F.col("votes")[tag]) for tag in tags))
        votes_df = self.votes.select("cue", vote_array.alias("ballot"))
        tag_indices = range(len(tags))

        def score_group(group: str) -> DataFrame:
            """Sum the feature votes per tag for each distinct value of a feature group."""
            distinct_df = contexts.select(
                _feature_group_struct(group, F.col("context"))
            ).distinct()
            features_df = distinct_df.select(
                group, F.explode(_extract_features(group)["cue"]).alias("cue")
            )
            scores = F.array(
                *(F.zeroifnull(F.sum(F.col("ballot")[i])) for i in tag_indices)
            )
            joined_df = join_lookup(features_df, votes_df, "cue", spread_by=[group])
            return joined_df.groupBy(group).agg(
                scores.cast("array<int>").alias(f"by_{group}")
            )

        def join_scores(
            df: DataFrame, struct_col: str, group: str, scores: DataFrame
        ) -> DataFrame:
            left_key, context_key, right_key = (
                _build_join_key(F.col(name), _FEATURE_GROUPS[group]).alias(group)
                for name in (struct_col, "context", group)
            )
            salted_join = SaltedJoin(
                df.select("*", left_key),
                group,
                [struct_col],
                contexts.select(context_key),
            )
            return salted_join.join(scores.withColumn(group, right_key)).drop(group)

        def sum_scores(left_col: str, right_col: str) -> Column:
            return F.array(
                *(F.col(left_col)[i] + F.col(right_col)[i] for i in tag_indices)
            )

        lead_df = join_scores(score_group("lead"), "lead", "form", score_group("form"))
        lead_df = lead_df.select(
            "lead", sum_scores("by_lead", "by_form").alias("by_lead")
        )
        trail_df = join_scores(contexts, "context", "trail", score_group("trail"))
        best_index = F.array_position("support", F.array_max("support")).cast("int")
        return (
            join_scores(trail_df, "context", "lead", lead_df)
            .withColumn("support", sum_scores("by_lead", "by_trail"))
            .select(
                _build_join_key(F.col("context"), _CONTEXT_FIELDS),
                F.element_at(F.lit(tags), best_index),
            )
            .toDF("context", "tag")
        )


def _tokens(
    sentences: DataFrame,
    words: Column,
    passthrough_col: Column,
    last_only: bool = False,
) -> DataFrame:
    """Explode sentences into one row per ``word``, with its ``pos`` and tagging ``context``."""

    def get_neighbour(offset: int) -> Column:
        return F.coalesce(F.lower(F.get("_words", F.col("pos") + offset)), F.lit(""))

    shape = (
        F.when(F.col("word").rlike(r"\A\d"), "number")
        .when(F.col("word").rlike(r"\A\p{Lu}") & (F.col("pos") > 0), "capital")
        .otherwise("plain")
    )
    context = F.struct(
        F.lower("word").alias("lower"),
        shape.alias("shape"),
        get_neighbour(-1).alias("before"),
        get_neighbour(1).alias("after"),
    )
    if last_only:
        exploded_words = F.inline_outer(last_occurrences("_words")).alias("word", "pos")
    else:
        exploded_words = F.posexplode_outer("_words").alias("pos", "word")
    return (
        sentences.withColumn("_words", words)
        .select("*", exploded_words)
        .filter(F.col("word").isNotNull())
        .select(passthrough_col, "pos", "word", context.alias("context"))
    )


def _feature_group_struct(group: str, context: Column) -> Column:
    return F.struct(
        *(context[field].alias(field) for field in _FEATURE_GROUPS[group])
    ).alias(group)


def _build_join_key(context: Column, fields: tuple[str, ...]) -> Column:
    """Combine context fields into a single binary join key.

    The key is prefixed with their hash, because sorting compares an 8-byte prefix first.
    """
    # 0xFF is a safe delimiter because it never occurs in UTF-8.
    parts = (
        part
        for field in fields
        for part in (F.lit(b"\xff"), context[field].cast("binary"))
    )
    return F.concat(F.unhex(F.hex(F.xxhash64(*map(context.getField, fields)))), *parts)


def _extract_features(group: str) -> Column:
    """Return the ``(cue, weight)`` pairs for a feature group column.

    The bias feature applies to every word, so every word gets a tag.
    """
    word, shape, before, after = map(
        F.col(group).getField, ("lower", "shape", "before", "after")
    )
    suffixes = [F.right(word, F.lit(length)) for length in (1, 2, 3)]
    templates = {
        "form": {
            _OWN_WORD: (_OWN_WEIGHT, [word]),
            "ending_1": (1.0, [shape, suffixes[0]]),
            "ending_2": (1.0, [shape, suffixes[1]]),
            "ending_3": (1.0, [shape, suffixes[2]]),
            "shape": (1.0, [shape]),
            _BIAS_FEATURE: (0.01, []),
        },
        "lead": {
            "word_before": (2.0, [word, before]),
            "before": (1.0, [before]),
            "ending_before": (1.0, [shape, suffixes[0], before]),
        },
        "trail": {"word_after": (1.0, [word, after]), "after": (1.0, [after])},
    }

    def build_feature(name: str, weight: float, parts: list[Column]) -> Column:
        feature_key = F.concat_ws(" ", F.lit(name), *parts)
        return F.struct(feature_key.alias("cue"), F.lit(weight).alias("weight"))

    return F.array(
        *(build_feature(name, *template) for name, template in templates[group].items())
    )
