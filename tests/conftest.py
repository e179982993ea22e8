import os
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import DataFrameWriter

from plaudit.models.trainers import SentimentTrainer, TopicTrainer
from plaudit.plans import training
from plaudit.plans.common_sql import REVIEWS
from plaudit.plans.language_sql import with_features_sql
from plaudit.session import build_session
from plaudit.storage import workspace
from plaudit.storage.folders import Folder
from tests import awkward_site
from tests.support import to_pandas_by_review_id, physical_plan, run_sql


@pytest.fixture(scope="session")
def spark():
    session = build_session(cores=4)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def site() -> str:
    """Path to a dataset of about 3,000 reviews, enough to train the models."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def tiny_site() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> str:
    """Path to a small dataset covering the edge cases that the table schemas allow."""
    return awkward_site.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def models_dir(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("models")


@pytest.fixture(scope="session")
def by_sentiment(spark, site, models_dir) -> pd.DataFrame:
    """The ``site`` reviews scored by the sentiment model, which is saved in ``models_dir``."""
    return to_pandas_by_review_id(
        training.sentiment_model(spark, site, output_dir=models_dir)
    )


@pytest.fixture(scope="session")
def by_topic(spark, site, models_dir) -> pd.DataFrame:
    """The ``site`` reviews scored by the topic model, which is saved in ``models_dir``."""
    return to_pandas_by_review_id(
        training.topic_model(spark, site, output_dir=models_dir)
    )


@pytest.fixture(scope="session")
def features(site) -> pd.DataFrame:
    """The distinct ``site`` reviews with their train/test assignment and features, computed in SQL."""
    columns, rows = run_sql(site, with_features_sql(REVIEWS))
    return pd.DataFrame(rows, columns=columns).set_index("review_id").sort_index()


@pytest.fixture
def no_fitting(monkeypatch) -> None:
    """Fail the test if it fits a model."""

    def fail_on_fit(*_):
        raise AssertionError("A saved model was fitted again")

    for trainer in (SentimentTrainer, TopicTrainer):
        monkeypatch.setattr(trainer, "fit", fail_on_fit)


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every Parquet write during a test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.fixture
def scratch_dir(monkeypatch, tmp_path_factory) -> Path:
    """An empty temporary directory that replaces the cluster's shared folder during a test."""
    path = tmp_path_factory.mktemp("shared")
    monkeypatch.setattr(
        workspace, "shared_folder", lambda spark: Folder(spark, str(path))
    )
    return path
