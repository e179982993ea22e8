import re

import pandas as pd

from plaudit import execution
from plaudit.execution import settings, create_small_dataframe
from plaudit.functions.tagging import WORD_CLASSES
from plaudit.functions.text import extract_words
from plaudit.models.tagger import LearnedTagger
from plaudit.plans import common, lexicons
from plaudit.plans.common_sql import IS_TRAIN, REVIEWS, WORDS, posexplode_sql
from plaudit.sources.tables import read_table
from plaudit.storage.folders import Folder
from plaudit.storage.workspace import materialize
from tests.support import (
    assert_same_rows,
    to_pandas_by_review_id,
    physical_plan,
    run_sql,
    read_stored_table,
)

TOKENS = f"""
SELECT review_id AS sentence_id, pos, token.word, token.tag, {IS_TRAIN} AS is_train
FROM ({posexplode_sql("SELECT sentence_id AS review_id, tokens FROM tagged_sentences", "tokens", "token")})
WHERE token.word IS NOT NULL"""


def test_learned_tagger_beats_most_frequent_tag_baseline(spark, site, tmp_path):
    columns, rows = run_sql(site, f"FROM ({TOKENS}) WHERE is_train AND tag IS NOT NULL")
    train = pd.DataFrame(rows, columns=columns)
    most_frequent_tags = train.groupby(train.word.str.lower()).tag.agg(
        lambda tags: tags.mode()[0]
    )

    test = (
        lexicons.train_pos_tagger(spark, site, output_dir=tmp_path).toPandas().dropna()
    )
    baseline = (
        test.word.str.lower().map(most_frequent_tags).fillna("NN") == test.true_tag
    ).mean()
    assert (test.predicted_tag == test.true_tag).mean() > baseline + 0.03

    text = "I want to order, the order was bad!"
    review_df = create_small_dataframe(spark, [("r", text)], "id string, text string")
    tagger = LearnedTagger.load(Folder(spark, str(tmp_path / "tagger")))
    tagged_df = tagger.tag(review_df, "id", extract_words("text"))
    assert [row.tag for row in sorted(tagged_df.where("word = 'order'").collect())] == [
        "VB",
        "NN",
    ]


def test_every_word_is_tagged_and_pos_counts_match_tags(spark, awkward, tmp_path):
    _, tokens = run_sql(awkward, TOKENS)
    predicted = lexicons.train_pos_tagger(spark, awkward, output_dir=tmp_path).collect()
    assert_same_rows(
        (row[:4] for row in predicted), (row[:4] for row in tokens if not row[4])
    )
    assert {row.predicted_tag for row in predicted} <= {
        row[3] for row in tokens if row[4]
    } - {None}

    tagger = LearnedTagger.load(Folder(spark, str(tmp_path / "tagger")))
    reviews_df = common.read_reviews(spark, awkward, "review_text").distinct()
    tagged = tagger.tag(
        reviews_df, "review_id", extract_words("review_text")
    ).toPandas()
    last_tags = tagged.sort_values("pos").groupby(["review_id", "word"]).tag.last()
    counts = to_pandas_by_review_id(
        lexicons.learned_pos_counts(spark, awkward, output_dir=tmp_path)
    )
    assert len(counts) == reviews_df.count()
    for word_class, prefix in WORD_CLASSES.items():
        expected = last_tags.str.startswith(prefix).groupby("review_id").sum()
        assert list(counts[word_class]) == list(
            expected.reindex(counts.index, fill_value=0)
        )


def test_only_ambiguous_and_rare_words_are_tagged_by_context(spark, monkeypatch):
    sentences = [[("to", "TO"), ("order", "VB")], [("the", "DT"), ("order", "NN")]] * 19
    rows = [[tokens] for tokens in [*sentences, [("the", "DT"), ("soup", "NN")]]]
    schema = "tokens array<struct<word: string, tag: string>>"
    tagger = LearnedTagger.fit(create_small_dataframe(spark, rows, schema))
    context_tagged_words = set()
    original_tag_contexts = LearnedTagger._tag_contexts

    def spy_tag_contexts(self, contexts_df):
        context_tagged_words.update(row.context.lower for row in contexts_df.collect())
        return original_tag_contexts(self, contexts_df)

    monkeypatch.setattr(LearnedTagger, "_tag_contexts", spy_tag_contexts)
    review_df = create_small_dataframe(
        spark, [("r", "to order the soup, the order")], "id string, text string"
    )
    tagged_df = LearnedTagger(materialize(tagger.votes)).tag(
        review_df, "id", extract_words("text")
    )
    assert [row.tag for row in sorted(tagged_df.collect())] == [
        "TO",
        "VB",
        "DT",
        "NN",
        "DT",
        "NN",
    ]
    assert context_tagged_words == {"order", "soup"}


def test_last_only_preserves_positions_and_contextual_tags(spark):
    train_rows = [
        [[("to", "TO"), ("order", "VB")]],
        [[("the", "DT"), ("order", "NN")]],
    ] * 19
    schema = "tokens array<struct<word: string, tag: string>>"
    tagger = LearnedTagger(
        materialize(
            LearnedTagger.fit(create_small_dataframe(spark, train_rows, schema)).votes
        )
    )
    rows = [
        (1, ["the", "order", None, "the", "Order", "to", "order"]),
        (2, []),
        (3, None),
    ]
    sentences_df = create_small_dataframe(spark, rows, "id int, words array<string>")
    tagged_df = tagger.tag(sentences_df, "id", sentences_df["words"], last_only=True)
    expected = [(1, 3, "the", "DT"), (1, 4, "Order", "NN"), (1, 5, "to", "TO")]
    assert sorted(tagged_df.collect()) == [*expected, (1, 6, "order", "VB")]


def test_pos_counts_do_not_shuffle_by_word(spark, awkward):
    plan = physical_plan(lexicons.learned_pos_counts(spark, awkward))
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((.*)", plan)
    assert shuffle_keys and not any(re.search(r"\bword#", key) for key in shuffle_keys)


def test_tags_are_unchanged_with_broadcast_disabled(spark, site, monkeypatch):
    expected = lexicons.train_pos_tagger(spark, site).collect()
    monkeypatch.setattr(execution, "BROADCAST_ROWS", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(lexicons.train_pos_tagger(spark, site).collect(), expected)


def test_learned_valences_agree_with_lexicon(spark, site, tmp_path):
    result_df = lexicons.learn_word_valences(spark, site, output_dir=tmp_path)
    words_sql = posexplode_sql(
        f"FROM ({REVIEWS}) WHERE stars IS NOT NULL", WORDS, "word"
    )
    counts_sql = (
        f"SELECT word, count(DISTINCT review_id) AS n FROM ({words_sql}) GROUP BY word"
    )
    _, expected = run_sql(site, f"{counts_sql} HAVING n >= 20")
    assert_same_rows(result_df.select("word", "reviews").collect(), expected)

    learned = result_df.toPandas()
    polar_words = learned[learned.lexicon_valence.abs() >= 1]
    assert learned.valence.between(-4, 4).all()
    assert (polar_words.valence * polar_words.lexicon_valence > 0).mean() > 0.85
    lexicon_df = read_table(spark, site, "sentiment_lexicon")
    assert (
        read_stored_table(spark, tmp_path / "learned_lexicon").dtypes
        == lexicon_df.dtypes
    )
