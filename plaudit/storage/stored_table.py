"""Versioned Parquet output tables with safe overwrite, append and upsert."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plaudit.storage.folders import Folder
from plaudit.storage.versions import (
    FULL,
    Version,
    get_latest_version,
    merged_kind,
    new_version,
    iter_committed_versions,
)

MAX_PATCHES = 16
MERGED_BATCHES = 16

_BATCH = "batch"
_PATCH_PREFIX = "patch-"
_TOMBSTONE_COLUMN = "_removed"


class StoredTable:
    """An output table stored as an append-only batch log or a snapshot with merge-on-read patches.

    An upsert writes only the changed rows. After ``MAX_PATCHES`` upserts, the table is compacted
    into a new snapshot to keep reads cheap. A log compacts every ``MERGED_BATCHES`` parts of the
    same tier into one, so the part count and write amplification grow logarithmically.
    """

    def __init__(self, folder: Folder):
        self.folder = folder
        self._schema: StructType | None = None

    def exists(self) -> bool:
        return get_latest_version(self.folder) is not None

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, defaulting to the latest."""
        parts = self._parts(version)
        if not parts:
            raise FileNotFoundError(f"No table is stored under {self.folder.path}")
        patches = [part for part in parts if part.kind.startswith(_PATCH_PREFIX)]
        paths = [part.folder.path for part in parts if part not in patches]
        df = self.folder.spark.read.load(paths, "parquet", self._schema)
        self._schema = df.schema
        return self._patched(df, patches) if patches else df

    def replace(self, df: DataFrame) -> "StoredTable":
        """Overwrite the table with ``df``."""
        return self._write(df, FULL)

    def append(self, df: DataFrame, batch_id: int) -> "StoredTable":
        """Append a streaming micro-batch. Replaying the same batch is idempotent."""
        self._write(df, _BATCH, batch_id)
        span = 1
        while (batch_id + 1) % (span * MERGED_BATCHES) == 0:
            span *= MERGED_BATCHES
        if span > 1:
            paths = [
                part.folder.path
                for part in self._parts()
                if part.number > batch_id - span
            ]
            recent_batches = self.folder.spark.read.load(paths, "parquet", self._schema)
            self._write(recent_batches, merged_kind(span), batch_id)
        return self

    def upsert(
        self, df: DataFrame, key: Sequence[str], cleared: DataFrame | None = None
    ) -> "StoredTable":
        """Upsert ``df``, replacing all stored rows with a matching key.

        Stored rows for the keys in ``cleared`` are deleted even if ``df`` has no replacement.
        Reads join on ``key``, so it should have few rows per value and be the same in every upsert.
        """
        if not self.exists():
            return self.replace(df)
        patch = df.withColumn(_TOMBSTONE_COLUMN, F.lit(False))
        if cleared is not None:
            tombstones = cleared.select(*key, F.lit(True).alias(_TOMBSTONE_COLUMN))
            patch = patch.unionByName(tombstones, allowMissingColumns=True)
        self._write(patch, _PATCH_PREFIX + "-".join(key))
        if len(self._parts()) > MAX_PATCHES:
            self.replace(self.read())
        return self

    def _write(
        self, df: DataFrame, kind: str, version: int | None = None
    ) -> "StoredTable":
        with new_version(self.folder, kind, version) as target:
            df.write.parquet(target.path)
        self._schema = StructType(
            [field for field in df.schema if field.name != _TOMBSTONE_COLUMN]
        )
        return self

    def _parts(self, version: int | None = None) -> list[Version]:
        """Return the table's committed versions, newest first, back to the last full snapshot."""
        parts = []
        for part in iter_committed_versions(self.folder, version):
            parts.append(part)
            if part.kind == FULL:
                break
        return parts

    def _patched(self, base: DataFrame, patches: list[Version]) -> DataFrame:
        key = patches[0].kind.removeprefix(_PATCH_PREFIX).split("-")
        reader = self.folder.spark.read.schema(
            StructType([*base.schema]).add(_TOMBSTONE_COLUMN, "boolean")
        )
        changes = reduce(
            DataFrame.unionByName,
            (
                reader.parquet(patch.folder.path).withColumn(
                    "_version", F.lit(patch.number)
                )
                for patch in patches
            ),
        )
        # Wrap the join key in a struct for null-safe equality.
        changes = changes.withColumn("_key", F.struct(*key))
        latest_versions = changes.groupBy("_key").agg(
            F.max("_version").alias("_version")
        )
        if len(patches) > 1:
            changes = changes.join(latest_versions, ["_key", "_version"], "left_semi")
        unchanged = base.withColumn("_key", F.struct(*key)).join(
            latest_versions, "_key", "left_anti"
        )
        upserts = changes.filter(~F.col(_TOMBSTONE_COLUMN))
        return unchanged.select(base.columns).union(upserts.select(base.columns))
