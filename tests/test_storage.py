from types import SimpleNamespace

import pytest

from plaudit.execution import create_small_dataframe
from plaudit.storage import stored_table
from plaudit.storage.folders import Folder
from plaudit.storage.stored_table import StoredTable
from plaudit.storage.workspace import materialize, scratch_scope, shared_folder
from tests.support import assert_same_rows, stopped_at


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(Folder(spark, str(tmp_path / "table")))


def make_key_value_df(spark, *rows):
    return create_small_dataframe(spark, rows, "key string, value int")


def assert_table_rows(table, *rows, version=None):
    assert_same_rows(StoredTable(table.folder).read(version).collect(), rows)


def test_reading_missing_table_raises(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_interrupted_write_preserves_previous_version(spark, table):
    table.replace(make_key_value_df(spark, ("a", 1)))
    with stopped_at("table"):
        table.replace(make_key_value_df(spark, ("b", 2)))
    assert_table_rows(table, ("a", 1))

    table.replace(make_key_value_df(spark, ("c", 3)))
    assert_table_rows(table, ("c", 3))
    assert_table_rows(table, ("a", 1), version=0)


def test_upsert_replaces_or_deletes_all_rows_for_a_key(spark, table):
    table.replace(
        make_key_value_df(spark, ("a", 1), ("a", 2), ("b", 3), ("c", 4), (None, 5))
    )
    delete_keys_df = make_key_value_df(spark, ("a", 0), ("b", 0), ("c", 0))
    table.upsert(make_key_value_df(spark, ("a", 6), (None, 7)), ["key"], delete_keys_df)
    table.upsert(make_key_value_df(spark, ("c", 8), ("c", 9), (None, 10)), ["key"])
    assert_table_rows(table, ("a", 6), ("c", 8), ("c", 9), (None, 10))


def test_upserts_are_compacted_into_full_snapshot(spark, table, monkeypatch):
    monkeypatch.setattr(stored_table, "MAX_PATCHES", 2)
    for value, key in enumerate("aba"):
        table.upsert(make_key_value_df(spark, (key, value)), ["key"])
    assert_table_rows(table, ("a", 2), ("b", 1))
    assert all(".full." in file for file in table.read().inputFiles())


def test_append_is_idempotent_for_replayed_batch(spark, table):
    for batch_id in (0, 1, 1):
        table.append(make_key_value_df(spark, ("a", batch_id)), batch_id)
    assert_table_rows(table, ("a", 0), ("a", 1))


def test_append_log_is_compacted_despite_replayed_batches(spark, table, monkeypatch):
    monkeypatch.setattr(stored_table, "MERGED_BATCHES", 2)
    for batch_id in (0, 1, 1, 2, 3, 3, 4, 5, 6):
        table.append(make_key_value_df(spark, ("a", batch_id)), batch_id)
    assert_table_rows(table, *(("a", batch_id) for batch_id in range(7)))
    assert_table_rows(table, ("a", 0), ("a", 1), ("a", 2), version=2)
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) == 3


def test_scratch_scope_cleans_up_only_its_own_files(spark, scratch_dir):
    outer_df = materialize(make_key_value_df(spark, ("a", 1)))
    with scratch_scope():
        materialize(outer_df)
        assert len(list(scratch_dir.iterdir())) == 2
    assert len(list(scratch_dir.iterdir())) == 1 and outer_df.count() == 1


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(make_key_value_df(spark, ("a", 1))).inputFiles()
    shared_path = shared_folder(spark).path.removeprefix("file:")
    assert files and all(shared_path in file for file in files)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
