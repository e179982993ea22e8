"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import logging
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from plaudit.storage.folders import Folder, ScratchFolder

log = logging.getLogger(__name__)

_scope: ContextVar[list[ScratchFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def shared_folder(spark: SparkSession) -> Folder:
    """Return the folder shared by all executors. Only local mode falls back to the temp directory."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if path:
        return Folder(spark, path)
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return Folder(spark, tempfile.gettempdir())


def output_folder(spark: SparkSession, output_dir: str | None) -> Folder:
    """Return the folder for a job's tables and models: ``output_dir`` if given, else a new one."""
    if output_dir is not None:
        return Folder(spark, str(output_dir))
    folder = shared_folder(spark) / f"plaudit-output-{uuid4().hex}"
    log.info("Writing to %s", folder.path)
    return folder


def scratch_folder(spark: SparkSession) -> ScratchFolder:
    """Create a folder that lives as long as the active ``scratch_scope``, or else the application."""
    folder = ScratchFolder(shared_folder(spark))
    if (scoped_folders := _scope.get()) is not None:
        scoped_folders.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, remove the scratch folders that this thread created inside the block."""
    scoped_folders: list[ScratchFolder] = []
    token = _scope.set(scoped_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in scoped_folders:
            folder.remove()


def materialize(df: DataFrame, target: ScratchFolder | None = None) -> DataFrame:
    """Compute ``df`` once by writing it to a scratch folder as Parquet and reading it back.

    Unlike a cache, the copy survives executor loss, truncates lineage and lets downstream steps
    read only the columns they need.
    """
    spark = df.sparkSession
    scratch = target or scratch_folder(spark)
    df.write.mode("append").parquet(scratch.path)
    return spark.read.schema(df.schema).parquet(scratch.path)
