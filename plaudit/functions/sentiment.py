"""Lexicon-based sentiment scoring, following Hutto and Gilbert, "VADER" (ICWSM 2014).

Valences are computed as exact decimals because scores are truncated to integer percentages, where
even the smallest floating-point error can change the result.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

SCORES = ("sentiment_neg", "sentiment_neu", "sentiment_pos", "sentiment_compound")

# Published VADER constants. A booster's effect decays with distance.
BOOSTER_DECAY = {1: Decimal("1"), 2: Decimal("0.95"), 3: Decimal("0.9")}
NEGATION = Decimal("-0.74")
CONTRAST_WORD = "but"
BEFORE_CONTRAST = Decimal("0.5")
AFTER_CONTRAST = Decimal("1.5")
COMPOUND_ALPHA = 15
POLARITY_THRESHOLD = 5

# Applying all the factors above increases the lexicon's decimal scale from 6 to 15.
LEXICON_TYPE = "decimal(8,6)"
VALENCE_TYPE = "decimal(18,15)"
_VALENCE_SUM_TYPE = "decimal(31,15)"


def apply_booster(valence: Column, booster: Column, distance: int) -> Column:
    """Shift the valence away from zero by the booster, if any. Negative boosters dampen it."""
    boost = booster * BOOSTER_DECAY[distance]
    return (
        F.when(booster.isNull() | (valence == 0), valence)
        .when(valence > 0, (valence + boost).cast(VALENCE_TYPE))
        .otherwise((valence - boost).cast(VALENCE_TYPE))
    )


def scale_valence(valence: Column, factor: Column) -> Column:
    """Multiply the valence by ``factor``, leaving it unchanged if the factor is null."""
    return F.coalesce((factor * valence).cast(VALENCE_TYPE), valence)


def contrast_factor(contrast_offset: Column) -> Column:
    """Return a factor that downweights words before the first "but" and upweights those after."""
    return F.when(contrast_offset < 0, BEFORE_CONTRAST).when(
        contrast_offset > 0, AFTER_CONTRAST
    )


def scores(
    valence: Column, word_count: Column, num_copies: Column
) -> dict[str, Column]:
    """Build aggregate expressions for the four ``SCORES`` as integer percentages.

    Each group contains ``num_copies`` copies of a text's valences. Each of its ``word_count`` words
    has weight ``1 + abs(valence)``. The negative, neutral and positive scores are proportions of
    the total weight, and the compound score normalizes the valence sum to [-1, 1].
    """
    positive = F.when(valence > 0, valence)
    negative = F.when(valence < 0, -valence)
    positive_sum = F.zeroifnull(F.sum(positive))
    negative_sum = F.zeroifnull(F.sum(negative))
    total_weight = (positive_sum + negative_sum + word_count * num_copies).cast(
        _VALENCE_SUM_TYPE
    )

    def compute_proportion(weight: Column) -> Column:
        # Decimal division is slow, so truncate to thousandths using doubles, then round half up
        # with an exact decimal comparison.
        weight = weight.cast(_VALENCE_SUM_TYPE)
        thousandths = F.try_divide(
            weight.cast("double") * 1000, total_weight.cast("double")
        ).cast("smallint")
        round_up_threshold = (thousandths * 2 + 1).cast("smallint") * total_weight
        return F.zeroifnull(
            (thousandths + (weight * 2000 >= round_up_threshold).cast("int")) / 1000
        )

    net_valence = (positive_sum - negative_sum).cast("double") / num_copies
    values = (
        compute_proportion(negative_sum + F.count(negative)),
        compute_proportion(
            word_count * num_copies - F.count(positive) - F.count(negative)
        ),
        compute_proportion(positive_sum + F.count(positive)),
        F.round(net_valence / F.sqrt(net_valence * net_valence + COMPOUND_ALPHA), 4),
    )
    return {name: (value * 100).cast("int") for name, value in zip(SCORES, values)}


def classify_polarity(compound: Column) -> Column:
    """Classify a compound score as 'positive', 'negative' or 'neutral' by standard thresholds."""
    return (
        F.when(compound >= POLARITY_THRESHOLD, "positive")
        .when(compound <= -POLARITY_THRESHOLD, "negative")
        .otherwise("neutral")
    )
