"""Detect benchmark contamination in a training corpus by word n-gram overlap."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.llm.positional_index import PositionalIndex, index_terms
from plaudit.llm.steps import self_contained, unique_column_name, join_document_results
from plaudit.storage.workspace import scratch_folder

WINDOW_WORDS = 10


def benchmark_windows(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return each item's sliding windows of ``window_words`` terms as phrases keyed by ``item_id``.

    An item shorter than the window yields one phrase, and an item with no words yields none.
    """
    items = benchmark.select("item_id", index_terms(F.col("text")).alias("terms"))
    last_start = F.greatest(F.size("terms") - window_words + 1, F.lit(1))
    return (
        items.filter(F.size("terms") > 0)
        .select("*", F.explode(F.sequence(F.lit(1), last_start)).alias("start"))
        .select("item_id", F.slice("terms", F.col("start"), window_words))
        .toDF("phrase_id", "terms")
    )


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
    index: PositionalIndex | None = None,
) -> DataFrame:
    """Add the ``n_words``, ``hit_words``, ``items`` and ``contaminated`` columns.

    ``hit_words`` holds the positions of words covered by a benchmark window match, in which words
    may be displaced by up to ``slop`` positions. ``items`` holds the matching item ids as sorted
    strings. An item with a null id contributes to ``hit_words`` but is omitted from ``items``.
    Pass a persisted ``index`` of the same documents to avoid building one.

    Null text has no words. Texts are not truncated, and duplicate rows get the same result. Empty
    input gives empty output. Other columns are preserved unless an output column has the same name.
    """

    def build_columns(result: Column) -> dict[str, Column]:
        fields = {name: result[name] for name in ("n_words", "hit_words", "items")}
        return fields | {"contaminated": F.size(result["hit_words"]) > 0}

    return join_document_results(
        docs,
        _find_contaminated_words(docs, benchmark, window_words, slop, index),
        build_columns,
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Return the rows with no contaminated words, keeping only the input columns."""
    contaminated = _find_contaminated_words(
        docs, benchmark, window_words, slop, None
    ).filter(F.size("hit_words") > 0)
    is_clean_col = unique_column_name(docs, "_clean")
    flagged = join_document_results(
        docs,
        contaminated.select("document"),
        lambda result: {is_clean_col: result.isNull()},
    )
    return flagged.filter(is_clean_col).drop(is_clean_col)


@self_contained
def _find_contaminated_words(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    slop: int,
    index: PositionalIndex | None,
) -> DataFrame:
    index = index or PositionalIndex.build(docs, scratch_folder(docs.sparkSession))
    matches = index.search(benchmark_windows(benchmark, window_words), slop)
    spans = F.transform(
        "starts", lambda start: F.sequence(start, start + F.col("length") - 1)
    )
    covered = F.array_distinct(F.flatten(spans)).alias("covered")
    return (
        index.documents()
        .unionByName(
            matches.select("document", "phrase_id", covered), allowMissingColumns=True
        )
        .groupBy("document")
        .agg(
            F.max("n_words").cast("long").alias("n_words"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("covered")))).alias(
                "hit_words"
            ),
            F.sort_array(F.collect_set("phrase_id")).alias("items"),
        )
    )
