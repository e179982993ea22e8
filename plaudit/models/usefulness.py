"""A fitted model that predicts usefulness from review text."""

from dataclasses import dataclass, field
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.execution import run_concurrently
from plaudit.models.features import STAGES, FeatureStage, add_features
from plaudit.storage import versions
from plaudit.storage.folders import Folder


@dataclass(frozen=True)
class UsefulnessModel:
    """Feature stages and the Spark ML pipeline that predicts votes from their output columns.

    ``notes`` holds numeric metadata saved with the model, such as a tuned hyperparameter value.
    """

    features: tuple[FeatureStage, ...]
    predictor: PipelineModel
    notes: dict[str, int | float] = field(default_factory=dict)

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace ``review_text`` with ``prediction``. ``df`` must be valid ``FeatureStage`` input."""
        first_stage, *remaining_stages = self.features
        features_df = first_stage.transform(df)
        if remaining_stages:
            features_df = add_features(features_df.distinct(), df, remaining_stages)
        passthrough_cols = df.drop("review_text").columns
        return self.predictor.transform(features_df).select(
            *passthrough_cols, "prediction"
        )

    def save(self, folder: Folder) -> None:
        """Save the model as a new version in ``folder``, retaining earlier versions."""
        with versions.new_version(folder) as version_folder:
            write_tasks = [
                partial(stage.save, version_folder / stage.name)
                for stage in self.features
            ]
            write_tasks.append(
                partial(self.predictor.save, (version_folder / "predictor").path)
            )
            if self.notes:
                note_cols = (
                    F.lit(value).alias(name) for name, value in self.notes.items()
                )
                notes_df = folder.spark.range(0, 1, numPartitions=1).select(*note_cols)
                write_tasks.append(
                    partial(notes_df.write.parquet, (version_folder / "notes").path)
                )
            run_concurrently(folder.spark, write_tasks)

    @classmethod
    def load(cls, folder: Folder) -> "UsefulnessModel":
        """Load the latest fully written model version."""
        version_folder = versions.current_folder(folder)
        features = tuple(
            stage.load(version_folder / stage.name)
            for stage in STAGES
            if version_folder.has(stage.name)
        )
        notes = {}
        if version_folder.has("notes"):
            notes = (
                folder.spark.read.parquet((version_folder / "notes").path)
                .first()
                .asDict()
            )
        return cls(
            features, PipelineModel.load((version_folder / "predictor").path), notes
        )

    @staticmethod
    def is_saved(folder: Folder) -> bool:
        return versions.get_latest_version(folder) is not None
