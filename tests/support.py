"""Test helpers for writing input tables, querying them with DuckDB and comparing rows."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plaudit.sources.tables import SCHEMAS
from plaudit.storage.folders import Folder
from plaudit.storage.stored_table import StoredTable


def write_table(data_dir: Path | str, table_name: str, rows: Iterable[dict]) -> None:
    """Append rows to a table as a new Parquet file. Missing columns are written as null."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    part_file = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(pa.Table.from_pylist(list(rows), schema), part_file)


def read_rows(data_dir: Path | str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def copy_site(source: str, target: Path, **overrides: list[dict] | None) -> str:
    """Copy all tables, replacing the rows of those in `overrides`. Pass None to omit a table."""
    for table_name in SCHEMAS:
        rows = (
            overrides[table_name]
            if table_name in overrides
            else read_rows(source, table_name)
        )
        if rows is not None:
            write_table(target, table_name, rows)
    return str(target)


def read_stored_table(spark: SparkSession, path: Path) -> DataFrame:
    return StoredTable(Folder(spark, str(path))).read()


def run_sql(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        result = connection.execute(query)
        return [column[0] for column in result.description], result.fetchall()


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match, ignoring order and comparing floats with a small tolerance."""

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    def approx_if_float(value):
        return (
            pytest.approx(value, rel=1e-9, abs=1e-9)
            if isinstance(value, float)
            else value
        )

    actual, expected = (
        sorted(map(tuple, rows), key=sort_key) for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        assert row == tuple(
            map(approx_if_float, expected_row)
        ), f"{row} differs from {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result_df: DataFrame, data_dir: str, query: str) -> None:
    columns, rows = run_sql(data_dir, query)
    assert result_df.columns == columns
    assert_same_rows(result_df.collect(), rows)


def to_pandas_by_review_id(df: DataFrame) -> pd.DataFrame:
    return df.toPandas().set_index("review_id", verify_integrity=True).sort_index()


def rmse(labels: pd.Series, predictions: pd.Series | float) -> float:
    return float(np.sqrt(((labels - predictions) ** 2).mean()))


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def stopped_at(path_part: str, committed: bool = False) -> Iterator[None]:
    """Inject and expect a failure before a matching folder's commit (after it, if `committed`)."""
    original_touch = Folder.touch

    def failing_touch(folder: Folder, name: str) -> None:
        if committed or path_part not in folder.path:
            original_touch(folder, name)
        if path_part in folder.path:
            raise OSError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="by the test"
    ):
        patch.setattr(Folder, "touch", failing_touch)
        yield
