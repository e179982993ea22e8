import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from plaudit.plans import preparation
from plaudit.sources.tables import MODEL_INPUT
from tests.support import physical_plan, read_stored_table


def test_validation_reports_missing_columns_and_type_mismatches(spark, tmp_path):
    table = pa.table(
        {"review_id": ["a"], "business_id": ["b"], "text": ["t"], "useful": ["3"]}
    )
    pq.write_table(table, tmp_path / "reviews.parquet")
    with pytest.raises(ValueError, match="user_id is missing; useful is string"):
        preparation.validate_reviews(spark, tmp_path)


def test_train_test_split_writes_two_model_input_tables(spark, awkward, tmp_path):
    splits = preparation.train_test_split(
        spark, awkward, output_dir=tmp_path
    ).toPandas()
    for name, mask in (("train", splits.is_train), ("test", ~splits.is_train)):
        table = read_stored_table(spark, tmp_path / name).toPandas()
        assert tuple(table.columns) == MODEL_INPUT
        assert sorted(table.review_id) == sorted(splits.review_id[mask])


def test_row_limit_is_pushed_down_to_scan(spark, site):
    limited_df = preparation.limit_rows(spark, site, limit=10)
    assert "LessThanOrEqual(review_id" in physical_plan(limited_df)
