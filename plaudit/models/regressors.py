"""Regressors for the final stage of a usefulness model."""

from pyspark.ml import Estimator
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor

from plaudit.functions.splits import SEED

Regressor = str | Estimator

RANDOM_FOREST = "random_forest"
BOOSTED_TREES = "boosted_trees"
LINEAR = "linear"

# Vote counts are long-tailed. Minimum leaf sizes keep a single outlier from getting its own leaf.
_REGRESSOR_FACTORIES = {
    RANDOM_FOREST: lambda seed: RandomForestRegressor(
        numTrees=20, maxDepth=5, minInstancesPerNode=15, seed=seed
    ),
    BOOSTED_TREES: lambda seed: GBTRegressor(
        maxIter=15, maxDepth=3, stepSize=0.15, minInstancesPerNode=20, seed=seed
    ),
    LINEAR: lambda seed: LinearRegression(solver="normal", regParam=0.01),
}


def check_regressor(regressor: Regressor) -> None:
    """Raise ValueError unless ``regressor`` is a known name or an estimator with featuresCol."""
    if isinstance(regressor, Estimator) and regressor.hasParam("featuresCol"):
        return
    if not isinstance(regressor, str) or regressor not in _REGRESSOR_FACTORIES:
        raise ValueError(
            f"Unknown regressor {regressor!r}; pass a Spark ML regressor or one of "
            + ", ".join(_REGRESSOR_FACTORIES)
        )


def make_regressor(
    regressor: Regressor, features_col: str, seed: int = SEED
) -> Estimator:
    """Create a regressor by name, or copy the given estimator, with ``features_col`` as input.

    An explicitly set ``featuresCol`` is preserved.
    """
    check_regressor(regressor)
    estimator = (
        _REGRESSOR_FACTORIES[regressor](seed)
        if isinstance(regressor, str)
        else regressor
    )
    if estimator.isSet("featuresCol"):
        return estimator.copy()
    return estimator.copy({estimator.getParam("featuresCol"): features_col})
