"""Poisson regression for vote counts."""

import sys
from collections.abc import Sequence

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame

from plaudit.execution import cached
from plaudit.models.linear import Moments, formula_model


def fit_poisson(df: DataFrame, feature_cols: Sequence[str]) -> PipelineModel:
    """Fit ``label`` by maximum likelihood with a log link, an intercept and no regularization."""
    with cached(df.select(*feature_cols, "label")) as train_df:
        moments = Moments.of(train_df, train_df.columns)
        if moments is None:
            return PipelineModel([formula_model("NULL")])
        input_cols = [feature_cols[index] for index in _independent_features(moments)]
        if not input_cols or moments.lowest[-1] == moments.highest[-1]:
            mean = max(float(moments.means[-1]), sys.float_info.epsilon)
            return PipelineModel([formula_model(f"{mean!r}D")])
        assembler = VectorAssembler(inputCols=input_cols, outputCol="features")
        regression = GeneralizedLinearRegression(
            family="poisson", maxIter=100, tol=1e-9
        )
        return Pipeline(stages=[assembler, regression]).fit(train_df)


def _independent_features(moments: Moments) -> list[int]:
    """Return the indices of linearly independent features.

    Constant and collinear features do not affect predictions but destabilize the solver.
    """
    covariances = moments.covariances.astype(float)
    selected: list[int] = []
    for index in range(len(covariances) - 1):
        candidate = [*selected, index]
        if np.linalg.matrix_rank(covariances[np.ix_(candidate, candidate)]) == len(
            candidate
        ):
            selected = candidate
    return selected
