"""Least-squares models fitted in a single pass over the data."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations_with_replacement

import numpy as np
from pyspark.ml import Estimator
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Moments:
    """Count, min/max, sums and cross-product sums for a set of columns, with the label last.

    Token counts and votes are integers, so their sums are exact. Combining them as fractions
    avoids rounding error, which keeps zero slopes exactly zero and preserves ties between reviews.
    """

    count: int
    lowest: np.ndarray
    highest: np.ndarray
    sums: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> "Moments | None":
        """Return the moments of rows with no nulls in ``columns``, or None if no rows qualify."""
        return cls.by(df, F.lit(True), columns).get(True)

    @classmethod
    def by(
        cls, df: DataFrame, group: Column, columns: Sequence[str]
    ) -> dict[object, "Moments"]:
        """Compute moments per group. Intended for low-cardinality keys, such as year."""
        values = [F.col(name).cast("double") for name in columns]
        products = [F.sum(a * b) for a, b in combinations_with_replacement(values, 2)]
        stats_df = (
            df.dropna(subset=list(columns))
            .groupBy(group.alias("group"))
            .agg(
                F.count("*").alias("rows"),
                F.array(*map(F.min, values)).alias("lowest"),
                F.array(*map(F.max, values)).alias("highest"),
                F.array(*map(F.sum, values)).alias("sums"),
                F.array(*products).alias("products"),
            )
        )
        return {row["group"]: cls._from_row(row) for row in stats_df.collect()}

    @classmethod
    def _from_row(cls, row: Row) -> "Moments":
        num_columns = len(row["sums"])
        products = np.empty((num_columns, num_columns), dtype=object)
        upper = np.triu_indices(num_columns)
        products[upper] = products.T[upper] = [
            Fraction(value) for value in row["products"]
        ]
        sums = np.array([Fraction(value) for value in row["sums"]])
        return cls(
            row["rows"],
            np.array(row["lowest"]),
            np.array(row["highest"]),
            sums,
            products,
        )

    def __add__(self, other: "Moments") -> "Moments":
        return Moments(
            self.count + other.count,
            np.minimum(self.lowest, other.lowest),
            np.maximum(self.highest, other.highest),
            self.sums + other.sums,
            self.products + other.products,
        )

    @property
    def means(self) -> np.ndarray:
        return self.sums / self.count

    @property
    def covariances(self) -> np.ndarray:
        """The population covariance matrix. Entries for constant columns are zero."""
        is_nonconstant = (self.lowest < self.highest).astype(object)
        covariances = self.products / self.count - np.outer(self.means, self.means)
        return covariances * np.outer(is_nonconstant, is_nonconstant)


@dataclass(frozen=True)
class Line:
    """A single-feature linear regression model."""

    intercept: Fraction
    slope: Fraction = Fraction(0)

    @classmethod
    def fit(cls, moments: Moments) -> "Line":
        """Fit the least-squares line. The slope is zero if the feature is constant."""
        variance, covariance = moments.covariances[0]
        slope = covariance / variance if variance > 0 else Fraction(0)
        mean_feature, mean_label = moments.means
        return cls(mean_label - slope * mean_feature, slope)

    def rmse(self, moments: Moments) -> float:
        """Return the RMSE on the data summarized by ``moments``."""
        residual_coefs = np.array([-self.slope, 1])
        bias = residual_coefs @ moments.means - self.intercept
        return math.sqrt(
            max(residual_coefs @ moments.covariances @ residual_coefs + bias * bias, 0)
        )


class LineRegressor(Estimator, HasFeaturesCol, HasLabelCol):
    """Fits a ``Line`` on a scalar numeric column. Predicts null if there are no labelled rows."""

    def __init__(self, featuresCol: str = "num", labelCol: str = "label"):
        super().__init__()
        self._set(featuresCol=featuresCol, labelCol=labelCol)

    def _fit(self, dataset: DataFrame) -> SQLTransformer:
        feature = self.getFeaturesCol()
        moments = Moments.of(dataset, [feature, self.getLabelCol()])
        if moments is None:
            return formula_model("NULL")
        line = Line.fit(moments)
        return formula_model(
            f"{float(line.intercept)!r}D + {float(line.slope)!r}D * `{feature}`"
        )


def formula_model(sql_expr: str) -> SQLTransformer:
    """Build a pipeline stage that computes ``prediction`` from a SQL expression."""
    return SQLTransformer(
        statement=f"SELECT *, double({sql_expr}) AS prediction FROM __THIS__"
    )


def ridge_coefficients(moments: Moments, penalty: float) -> list[float]:
    """Return the ridge regression coefficients for standardized features.

    Minimizes MSE + ``penalty`` * sum of squared coefficients. The label is not scaled, and
    constant features get a coefficient of 0.
    """
    covariances = moments.covariances.astype(float)
    stddevs = np.sqrt(np.diag(covariances)[:-1].clip(min=0))
    scale = np.divide(1, stddevs, out=np.zeros_like(stddevs), where=stddevs > 0)
    correlations = covariances[:-1, :-1] * np.outer(scale, scale)
    regularized = correlations + penalty * np.eye(len(scale))
    return np.linalg.solve(regularized, covariances[:-1, -1] * scale).tolist()
