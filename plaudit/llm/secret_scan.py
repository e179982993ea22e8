"""Detect credentials in text using only DataFrame operations.

Regular expressions match secrets with a known format. Every other long token goes through a set of
randomness tests and is treated as a secret unless randomness is rejected. Text is scanned map-side,
and only the matches are shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plaudit.llm.randomness import infer_encoding, with_p_values
from plaudit.llm.steps import document_key, self_contained, join_document_results
from plaudit.operators.skew import SaltedJoin
from plaudit.storage.workspace import materialize

# Known secret formats. Their order breaks ties between spans with the same start.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    ),
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
RANDOM_KIND = "random"

MIN_ASSIGNED_LENGTH = 6
MIN_TOKEN_LENGTH = 20
FALSE_DISCOVERY_RATE = 0.01

# P-values are binned on a log scale, with 64 bins per factor of two, down to 2 ** -128.
_STEPS_PER_HALVING = 64
_MIN_P_VALUE = 2.0**-128


def with_secret_spans(
    docs: DataFrame,
    min_token_length: int = MIN_TOKEN_LENGTH,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
) -> DataFrame:
    """Add a ``secrets`` array of (``kind``, ``start``, ``end``) spans, sorted by start, then kind.

    Positions are zero-based code point offsets, and the end is exclusive. Spans of the same kind
    never overlap. A kind is either a key of ``PATTERNS``, which is exempt from the randomness
    tests, or ``random`` for tokens that pass them (see ``filter_random_tokens``). Null or empty
    text has no spans. Texts are not truncated, and duplicate rows get the same spans. Empty input
    gives empty output. Other columns are preserved unless an output column has the same name.
    """
    if min_token_length < 2:
        raise ValueError(
            f"The tests need tokens of two symbols or more, not {min_token_length}"
        )
    spans = _find_secret_spans(docs, min_token_length, false_discovery_rate)
    return join_document_results(
        docs,
        spans,
        lambda result: {"secrets": F.coalesce(result["secrets"], F.array())},
    )


def filter_random_tokens(
    scored_tokens: DataFrame, false_discovery_rate: float
) -> DataFrame:
    """Keep the rows of ``token``, ``encoding`` and ``p_value`` where randomness is not rejected.

    Each rejection is a discovery, so a false discovery is a missed secret. The Benjamini-Hochberg
    procedure limits the expected fraction of truly random tokens among those rejected to
    ``false_discovery_rate``. Test power grows with token length, so the procedure is applied per
    encoding and power-of-two length bucket, across the whole corpus. It uses a histogram of
    p-values, rounded up, to avoid a global sort.
    """
    neg_log2_p = -F.log2(F.greatest("p_value", F.lit(_MIN_P_VALUE)))
    binned = scored_tokens.withColumns(
        {
            "family": F.struct(
                "encoding", F.floor(F.log2(F.length("token"))).alias("size")
            ),
            "step": F.floor(neg_log2_p * _STEPS_PER_HALVING),
        }
    )
    family_window = Window.partitionBy("family")
    rank_fraction = F.sum("count").over(family_window.orderBy(F.desc("step"))) / F.sum(
        "count"
    ).over(family_window)
    is_significant = (
        F.pow(2, -F.col("step") / _STEPS_PER_HALVING)
        <= false_discovery_rate * rank_fraction
    )
    cutoffs = (
        binned.groupBy("family", "step")
        .count()
        .select("family", F.when(is_significant, F.col("step")).alias("step"))
        .groupBy("family")
        .agg(F.min("step").alias("cutoff"))
    )
    # The cutoffs are safe to broadcast: there are at most 31 families per encoding.
    is_random = F.col("cutoff").isNull() | (F.col("step") < F.col("cutoff"))
    return (
        binned.join(F.broadcast(cutoffs), "family")
        .filter(is_random)
        .select(scored_tokens.columns)
    )


@self_contained
def _find_secret_spans(
    docs: DataFrame, min_token_length: int, false_discovery_rate: float
) -> DataFrame:
    """Return the ``secrets`` array for each document that contains at least one secret."""
    patterns = PATTERNS | {
        RANDOM_KIND: rf"[A-Za-z0-9+/_-]{{{min_token_length},}}={{0,2}}"
    }
    matches = materialize(_locate_matches(docs, patterns))

    assigned_value = F.regexp_extract("match", PATTERNS["assign"], 2)
    is_long_enough = (F.col("kind") != "assign") | (
        F.length(assigned_value) >= MIN_ASSIGNED_LENGTH
    )
    pattern_matches = matches.filter((F.col("kind") != RANDOM_KIND) & is_long_enough)

    candidates = matches.filter(F.col("kind") == RANDOM_KIND).withColumn(
        "token", F.rtrim("match", F.lit("="))
    )
    encoding = infer_encoding(F.col("token"))
    tokens = candidates.select("token").distinct().withColumn("encoding", encoding)
    scored_tokens = materialize(with_p_values(tokens.dropna()))
    secret_tokens = filter_random_tokens(scored_tokens, false_discovery_rate).select(
        "token"
    )
    random_matches = SaltedJoin(candidates, "token", ["document", "start"]).join(
        secret_tokens, "left_semi"
    )

    span = F.struct("kind", "start", "end").alias("span")
    sorted_spans = F.array_sort(F.collect_list(F.struct("start", "ordinal", span)))
    secret_matches = pattern_matches.unionByName(random_matches.drop("token"))
    return secret_matches.groupBy("document").agg(sorted_spans["span"].alias("secrets"))


def _locate_matches(docs: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """Return one row per match, with a per-document ``ordinal`` ordered by kind, then position.

    Spark does not return match offsets, so they are derived from a running sum of gap and match
    lengths.
    """
    matches = F.concat(
        *(_matches_with_gaps(kind, pattern) for kind, pattern in patterns.items())
    )
    running_window = Window.partitionBy("document", "kind").orderBy("ordinal")
    end = F.sum(F.col("gap").cast("long") + F.length("match")).over(running_window)
    return (
        docs.select(document_key(), F.posexplode(matches).alias("ordinal", "found"))
        .select("document", "ordinal", "found.*")
        .filter(F.col("match").isNotNull())
        .distinct()
        .withColumn("end", end)
        .withColumn("start", F.col("end") - F.length("match"))
    )


def _matches_with_gaps(kind: str, pattern: str) -> Column:
    """Pair each match with the length of the preceding gap. The trailing gap has a null match."""

    def build_entry(match: Column, gap: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"), match.alias("match"), F.length(gap).alias("gap")
        )

    text = F.col("text")
    entries = F.zip_with(
        F.regexp_extract_all(text, F.lit(pattern), 0),
        F.split(text, pattern),
        build_entry,
    )
    return F.when(text.rlike(pattern), entries).otherwise(F.array())
