"""Statistical randomness tests for tokens, implemented as column expressions.

Each test returns a p-value under the null hypothesis that the symbols are independent and uniformly
distributed over the token's alphabet.
"""

import math
from functools import reduce
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.functions.arrays import bind

# Alphabets of common encodings, smallest first, each ordered by symbol value.
ALPHABETS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
}
P_VALUE_COLUMNS = ("p_symbols", "p_classes", "p_runs", "p_serial")

_CHARACTER_CLASSES = ("[a-z]", "[A-Z]", "[^a-zA-Z]")
# Error function approximation from Abramowitz and Stegun, 7.1.26, highest power first.
_ERFC_SCALE = 0.3275911
_ERFC_TERMS = (1.061405429, -1.453152027, 1.421413741, -0.284496736, 0.254829592)


def infer_encoding(token: Column) -> Column:
    """Return the encoding with the smallest alphabet that covers the token, or null if none does.

    Letters-only tokens count as base62, since they are not evidence of a single-case encoding.
    """
    candidates = (
        F.when(F.btrim(token, F.lit(alphabet)) == "", name)
        for name, alphabet in ALPHABETS.items()
    )
    return F.coalesce(F.when(token.rlike(r"\A[A-Za-z]*\z"), "base62"), *candidates)


def with_p_values(tokens: DataFrame) -> DataFrame:
    """Add ``P_VALUE_COLUMNS`` and a combined ``p_value`` to rows of ``token`` and ``encoding``.

    Tokens must have at least two symbols. The tests are dependent, so their p-values are combined
    with the Simes method.
    """
    token = F.col("token")
    alphabet = F.col("alphabet")
    values = F.col("values")
    alphabets = F.create_map(
        *(F.lit(part) for entry in ALPHABETS.items() for part in entry)
    )
    # Standardize symbol values to zero mean and unit variance.
    base = F.length(alphabet)
    mean = (base + 1) / 2
    stddev = F.sqrt((base * base - 1) / 12)
    symbols = F.regexp_extract_all(token, F.lit("."), 0)
    standardized = F.transform(
        symbols, lambda symbol: (F.instr(alphabet, symbol) - mean) / stddev
    )
    num_pairs = F.size(values) - 1
    products = F.zip_with(
        F.slice(values, 1, num_pairs), F.slice(values, 2, num_pairs), lambda a, b: a * b
    )

    p_values = (
        _symbol_uniformity_p_value(token, alphabet),
        _class_uniformity_p_value(token, alphabet),
        _runs_test_p_value(F.col("products")),
        _serial_correlation_p_value(F.col("products")),
    )
    simes = F.transform(
        F.array_sort(F.array(*P_VALUE_COLUMNS)),
        lambda p, rank: p * len(P_VALUE_COLUMNS) / (rank + 1),
    )
    return (
        tokens.withColumn("alphabet", alphabets[F.col("encoding")])
        .withColumn("values", standardized)
        .withColumn("products", products)
        .withColumns(dict(zip(P_VALUE_COLUMNS, p_values)))
        .withColumn("p_value", F.array_min(simes))
        .drop("alphabet", "values", "products")
    )


def _symbol_uniformity_p_value(token: Column, alphabet: Column) -> Column:
    """Run Pearson's chi-squared test on symbol counts, using the Wilson-Hilferty approximation."""
    length, base = F.length(token), F.length(alphabet)
    sum_squared_counts = F.aggregate(
        F.regexp_extract_all(alphabet, F.lit("."), 0),
        F.lit(0.0),
        lambda acc, symbol: acc + F.pow(length - F.length(F.replace(token, symbol)), 2),
    )
    statistic = sum_squared_counts * base / length - length
    variance = 2 / (9 * (base - 1))
    return _normal_tail(
        (F.cbrt(statistic / (base - 1)) - 1 + variance) / F.sqrt(variance)
    )


def _class_uniformity_p_value(token: Column, alphabet: Column) -> Column:
    """Run a chi-squared test on the counts of lowercase, uppercase and other characters.

    This test has statistical power even on short tokens.
    """
    class_sizes = [
        F.regexp_count(alphabet, F.lit(char_class)) for char_class in _CHARACTER_CLASSES
    ]
    statistic = F.lit(0.0)
    for char_class, size in zip(_CHARACTER_CLASSES, class_sizes):
        expected = F.length(token) * (size / F.length(alphabet))
        residual = F.regexp_count(token, F.lit(char_class)) - expected
        statistic += F.when(size > 0, F.pow(residual, 2) / expected).otherwise(0)
    has_three_classes = F.least(*class_sizes) > 0
    return F.when(has_three_classes, F.exp(-statistic / 2)).otherwise(
        _two_sided_p_value(F.sqrt(statistic))
    )


def _runs_test_p_value(products: Column) -> Column:
    """Apply a runs test over the lower and upper halves of the alphabet.

    Under the null hypothesis, each symbol ends a run with probability 0.5.
    """
    sign_changes = F.size(F.filter(products, lambda product: product < 0))
    num_pairs = F.size(products)
    # Subtract 1 as a continuity correction.
    return _two_sided_p_value(
        F.greatest(F.abs(2.0 * sign_changes - num_pairs) - 1, F.lit(0.0))
        / F.sqrt(num_pairs)
    )


def _serial_correlation_p_value(products: Column) -> Column:
    """Test the symbol values for lag-1 autocorrelation."""
    total = F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)
    return _two_sided_p_value(total / F.sqrt(F.size(products)))


def _two_sided_p_value(z: Column) -> Column:
    """Return ``P(|Z| > |z|)`` for a standard normal variable ``Z``."""

    def erfc(x: Column) -> Column:
        t = 1 / (1 + _ERFC_SCALE * x)
        return reduce(lambda acc, coeff: (acc + coeff) * t, _ERFC_TERMS, 0.0) * F.exp(
            -x * x
        )

    return bind(F.abs(z) / math.sqrt(2), erfc)


def _normal_tail(z: Column) -> Column:
    """Return ``P(Z > z)`` for a standard normal variable ``Z``."""
    return bind(z, lambda x: 0.5 - F.signum(x) * (1 - _two_sided_p_value(x)) / 2)
