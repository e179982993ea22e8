import random

from pyspark.ml.feature import Tokenizer
from pyspark.sql import functions as F

from plaudit.execution import create_small_dataframe
from plaudit.functions import text
from plaudit.operators.stop_words import StopWords
from tests.awkward_site import EDGE_CASE_TEXTS, STOP_WORDS
from tests.support import assert_same_rows


def make_texts_df(spark, texts):
    return create_small_dataframe(spark, enumerate(texts), "id int, text string")


def test_cleans_and_tokenizes_text(spark):
    cases = [
        ("Great food!!", "Great food", ["great", "food"]),
        ("Don't go_$+", "Dont go", ["dont", "go"]),
        ("5 stars", "  stars", ["", "", "stars"]),
        ("end 42", "end   ", ["end"]),
        ("a\r\nb", "a\r\nb", ["a", "", "b"]),
        ("", "", [""]),
        (None, "", [""]),
        ("!!!", "", [""]),
        ("123", "   ", []),
        ("ΟΔΟΣ İ É ٣", "ΟΔΟΣ İ É ٣", ["οδος", "i̇ é", "٣"]),
    ]
    df = make_texts_df(spark, [case[0] for case in cases])
    actual_df = df.select("text", text.clean("text"), text.clean_tokens("text"))
    assert_same_rows(actual_df.collect(), cases)


def test_tokens_and_token_count_match_spark_tokenizer(spark):
    rng = random.Random(1)
    alphabet = "aB \t\n\v1!' \u0085 é"
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(7))) for _ in range(3000)]
    df = make_texts_df(spark, texts).withColumn("cleaned", text.clean("text"))
    for input_col in ("text", "cleaned"):
        df = Tokenizer(inputCol=input_col, outputCol=f"{input_col}_tokens").transform(
            df
        )

    matches_tokenizer = (
        (F.col("text_tokens") == text.raw_tokens("text"))
        & (F.col("cleaned_tokens") == text.clean_tokens("text"))
        & (F.size("cleaned_tokens") == text.token_count("text"))
    )
    assert df.filter(matches_tokenizer).count() == len(texts)


def test_hash_text_distinguishes_null_from_empty_string(spark):
    hashes_df = make_texts_df(spark, [None, "", "a", "A", "a"]).select(
        text.hash_text("text")
    )
    assert hashes_df.dropna().distinct().count() == 4


def test_terms_preserve_punctuation_duplicates_and_empty_tokens(spark):
    reviews_df = create_small_dataframe(
        spark, [["The  slow, slow THE, itself "]] * 2, "review_text string"
    )
    (document,) = StopWords.english(spark).documents(reviews_df).collect()
    assert document["terms"] == ["", "slow,", "slow", "the,"]


def test_stop_word_join_matches_inline_filter(spark):
    stop_words_df = create_small_dataframe(
        spark, ([word] for word in STOP_WORDS), "word string"
    )
    df = make_texts_df(spark, EDGE_CASE_TEXTS)
    tokens = text.raw_tokens("text")
    inline_df = StopWords(stop_words_df).with_terms(df, tokens)
    joined_df = StopWords(stop_words_df, inline_limit=2).with_terms(df, tokens)
    assert_same_rows(joined_df.collect(), inline_df.collect())
