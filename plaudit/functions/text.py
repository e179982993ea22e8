"""Review text cleaning and tokenization. Null text is treated as empty unless noted otherwise."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators other than the space. Listed explicitly because Java regexes match a character list
# faster than a range.
_CONTROL_WHITESPACE = "\t\n\v\f\r"
_CONTROL_WHITESPACE_AND_DIGITS = _CONTROL_WHITESPACE + string.digits
_NON_WORD_CHARS = " " + _CONTROL_WHITESPACE_AND_DIGITS + string.punctuation


def clean(text: Column | str) -> Column:
    """Remove ASCII punctuation and replace each ASCII digit with a space."""
    return F.regexp_replace(_remove_punctuation(text), "[0-9]", " ")


def raw_tokens(text: Column | str) -> Column:
    """Lowercase the text and split on each ASCII whitespace character.

    Leading and interior empty tokens are kept and trailing ones are dropped. Empty text yields one
    empty token, and whitespace-only text yields none.
    """
    text = _or_empty(text)
    return F.when(text.rlike(r"\A\s+\z"), F.array()).otherwise(
        _split(text, _CONTROL_WHITESPACE)
    )


def clean_tokens(text: Column | str) -> Column:
    """Return the ``raw_tokens`` of the cleaned text."""
    tokens = _split(_remove_punctuation(text), _CONTROL_WHITESPACE_AND_DIGITS)
    return F.when(_is_blank_after_cleaning(text), F.array()).otherwise(tokens)


def drop_empty(tokens: Column | str) -> Column:
    """Remove empty tokens, preserving order and duplicates."""
    return F.array_remove(tokens, "")


def extract_words(text: Column | str) -> Column:
    """Return the non-empty tokens of the cleaned text."""
    return drop_empty(clean_tokens(text))


def join_words(tokens: Column | str) -> Column:
    """Join tokens with single spaces."""
    return F.array_join(tokens, " ")


def has_words(text: Column | str) -> Column:
    """Return whether any non-whitespace characters remain after cleaning."""
    return _or_empty(text).rlike(r"[^\p{Punct}\d\s]")


def token_count(text: Column | str) -> Column:
    """Return the number of ``clean_tokens`` by counting separators, without building the array."""
    trimmed = F.rtrim(_or_empty(text), F.lit(_NON_WORD_CHARS))
    num_spaces = F.octet_length(trimmed) - F.octet_length(
        F.replace(trimmed, F.lit(" "))
    )
    num_other_separators = F.regexp_count(
        trimmed, F.lit(f"[{_CONTROL_WHITESPACE_AND_DIGITS}]")
    )
    return (
        num_spaces
        + num_other_separators
        + F.when(_is_blank_after_cleaning(text), 0).otherwise(1)
    )


def hash_text(text: Column | str) -> Column:
    """Return a SHA-256 digest for comparing texts.

    Null maps to empty bytes, so the result is never null and distinguishes null from empty text.
    """
    return F.coalesce(F.unhex(F.sha2(text, 256)), F.lit(b""))


def _or_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def _remove_punctuation(text: Column | str) -> Column:
    return F.regexp_replace(_or_empty(text), r"\p{Punct}", "")


def _is_blank_after_cleaning(text: Column | str) -> Column:
    return ~has_words(text) & _or_empty(text).rlike(r"[\d\s]")


def _split(text: Column, separators: str) -> Column:
    return F.split(
        F.rtrim(F.regexp_replace(F.lower(text), f"[{separators}]", " ")), " "
    )
