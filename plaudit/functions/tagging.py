"""Part-of-speech rules, based on Brill, "A Simple Rule-Based Part of Speech Tagger" (1992)."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Suffixes used to infer a word's Penn Treebank tag. The first match wins.
TAG_SUFFIXES = {
    "RB": ("ly",),
    "VBG": ("ing",),
    "VBD": ("ed",),
    "JJS": ("est",),
    "JJ": ("ble", "ful", "ous", "ive", "less"),
    "NNS": ("s",),
}
DEFAULT_TAG = "NN"

# Tags that depend on the preceding word.
AMBIGUOUS_TAGS = ("NN", "VB")

# Maps each word-class count column to the two-letter tag prefix it counts.
WORD_CLASSES = {
    "character_adj": "JJ",
    "character_noun": "NN",
    "character_verb": "VB",
    "character_adv": "RB",
}


def guess_tag(word: Column) -> Column:
    """Infer the tag of a lowercase out-of-vocabulary word from its suffix. Null returns null."""
    tag = F.when(word.isNull(), None)
    for candidate_tag, suffixes in TAG_SUFFIXES.items():
        tag = tag.when(
            reduce(operator.or_, map(word.endswith, suffixes)), candidate_tag
        )
    return tag.otherwise(DEFAULT_TAG)


def correct_tag(tag: Column, previous_tag: Column) -> Column:
    """Retag a noun after "to" or a modal as a verb, and a verb after a determiner as a noun."""
    return (
        F.when((tag == "NN") & previous_tag.isin("TO", "MD"), "VB")
        .when((tag == "VB") & (previous_tag == "DT"), "NN")
        .otherwise(tag)
    )
