"""Rules that adjust a sentiment word's valence based on its context window.

Each input row describes one word and its neighbours, which the rules access through ``context``.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from plaudit.functions.sentiment import (
    LEXICON_TYPE,
    NEGATION,
    VALENCE_TYPE,
    scale_valence,
)

# Published VADER idioms, each mapped to a valence that overrides that of its words.
IDIOMS = {
    "bad ass": Decimal("1.5"),
    "cut the mustard": Decimal("2.0"),
    "hand to mouth": Decimal("-2.0"),
    "kiss of death": Decimal("-1.5"),
    "the bomb": Decimal("3.0"),
    "the shit": Decimal("3.0"),
    "yeah right": Decimal("-2.0"),
}

# VADER bigram dampeners, mapped to the amount added to the valence.
DAMPENERS = dict.fromkeys(("just enough", "kind of", "sort of"), Decimal("-0.293"))

# Before these words, "never" intensifies instead of negating. The factor decays with distance.
DEGREE_WORDS = ("so", "this")
EMPHASIS_FACTORS = {2: Decimal("1.5"), 3: Decimal("1.25")}

# Inclusive (start, end) offsets of candidate phrases before a word, in order of precedence.
_PRECEDING_IDIOM_SPANS = ((-3, -1), (-2, -1), (-3, -2))
_DAMPENER_SPANS = ((-2, -1), (-3, -2))


def context_column_name(field: str, offset: int) -> str:
    return f"_{field}{offset:+d}"


def context(field: str, offset: int) -> Column:
    """Return the ``word``, ``valence``, ``booster`` or ``negator`` at an offset, or null."""
    return F.col(context_column_name(field, offset))


class CoreRules:
    """Booster and negation rules over the three preceding words."""

    offsets = range(-3, 1)

    def factor(self, distance: int) -> Column:
        """Return the valence multiplier from the word ``distance`` positions back, or null."""
        return F.when(context("negator", -distance), NEGATION)

    def finish(self, valence: Column) -> Column:
        """Return the final valence after the per-word adjustments have been applied."""
        return valence


class FullRules(CoreRules):
    """Core rules plus idioms, bigram dampeners and special handling of "never" and "least".

    As in VADER, boosters and the "kind" in "kind of" have no valence of their own, and idioms and
    dampeners apply only if the word at offset -3 exists and has no valence. Idioms containing the
    current word take precedence (longest first, then rightmost) over idioms that precede it.
    """

    def __init__(
        self,
        idioms: Mapping[str, Decimal] = IDIOMS,
        dampeners: Mapping[str, Decimal] = DAMPENERS,
    ):
        self._idioms, self._dampeners = idioms, dampeners
        lengths = sorted({len(idiom.split()) for idiom in idioms} | {2}, reverse=True)
        containing_spans = [
            (-i, length - 1 - i) for length in lengths for i in range(length)
        ]
        self._idiom_spans = (*containing_spans, *_PRECEDING_IDIOM_SPANS)
        self.offsets = range(min(1 - lengths[0], CoreRules.offsets.start), lengths[0])

    def factor(self, distance: int) -> Column:
        if distance not in EMPHASIS_FACTORS:
            return super().factor(distance)
        is_emphasized = (context("word", -distance) == "never") & _is_degree_word(
            1 - distance
        )
        if distance == 3:
            is_emphasized |= (
                _is_degree_word(-1) & context("word", -distance).isNotNull()
            )
        return F.when(is_emphasized, EMPHASIS_FACTORS[distance]).otherwise(
            super().factor(distance)
        )

    def finish(self, valence: Column) -> Column:
        idiom_valence = _lookup_first_phrase(self._idioms, self._idiom_spans)
        dampening = _lookup_first_phrase(self._dampeners, _DAMPENER_SPANS)
        phrase_rules_apply = (
            context("word", -3).isNotNull() & context("valence", -3).isNull()
        )

        valence = F.coalesce(F.when(phrase_rules_apply, idiom_valence), valence)
        valence += F.zeroifnull(F.when(phrase_rules_apply, dampening))
        valence = scale_valence(valence, F.when(_follows_least(), NEGATION))

        is_modifier = context("booster", 0).isNotNull() | (_phrase(0, 1) == "kind of")
        return F.when(
            context("valence", 0).isNotNull() & ~is_modifier, valence.cast(VALENCE_TYPE)
        )


def _lookup_first_phrase(
    lexicon: Mapping[str, Decimal], spans: Sequence[tuple[int, int]]
) -> Column:
    """Return the value of the first span matching a phrase in ``lexicon``, or null."""
    keys = F.lit(list(lexicon)).cast("array<string>")
    lookup_map = F.map_from_arrays(
        keys, F.lit(list(lexicon.values())).cast(f"array<{LEXICON_TYPE}>")
    )
    # Separate lookups would make the generated code too large for the JVM to compile.
    phrases = F.array(*(_phrase(*span) for span in spans))
    return lookup_map[
        F.get(F.filter(phrases, lambda phrase: phrase.isin(list(lexicon))), 0)
    ]


def _is_degree_word(offset: int) -> Column:
    return context("word", offset).isin(*DEGREE_WORDS)


def _follows_least() -> Column:
    """Return whether the word follows a negating "least", excluding "at least" and "very least"."""
    is_exempt = _phrase(-2, -1).isin("at least", "very least")
    return (
        (context("word", -1) == "least") & context("valence", -1).isNull() & ~is_exempt
    )


def _phrase(start: int, end: int) -> Column:
    return F.concat_ws(
        " ", *(context("word", offset) for offset in range(start, end + 1))
    )
