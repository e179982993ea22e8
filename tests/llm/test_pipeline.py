import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from plaudit.execution import create_small_dataframe
from plaudit.llm.tables import SCHEMAS
from plaudit.storage.workspace import materialize
from tests.llm.support import (
    COLLIDING_COLUMNS,
    make_documents_df,
    make_edge_case_documents,
    generate_prose,
)

FOOTER = "A footer that several documents end with."
QUESTION = generate_prose(500, 25)


def generate_junk(seed: int) -> str:
    """Generate synthetic, deliberately corrupted text."""
    return generate_prose(seed, 100).upper().replace(" ", "!!! ")


DOCUMENTS = {
    **{doc_id: generate_prose(doc_id, 100) for doc_id in range(40)},
    **{doc_id: generate_junk(doc_id) for doc_id in range(40, 61)},
    70: f"{generate_prose(70, 100)}\n{FOOTER}",
    71: f"{generate_prose(71, 100)}\n{FOOTER}",
    72: generate_prose(72, 3000),
    73: generate_prose(72, 3000) + " Zu",
    74: f"{generate_prose(74, 100)} {QUESTION}",
}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": [
            (doc_id, text, "en", "test", len(text))
            for doc_id, text in DOCUMENTS.items()
        ],
        "labels": [(doc_id, int(doc_id < 40), 0) for doc_id in range(60)],
        "benchmark": [(1, QUESTION)],
    }
    for name, rows in tables.items():
        create_small_dataframe(spark, rows, SCHEMAS[name]).write.parquet(
            str(corpus_dir / f"{name}.parquet")
        )
    return str(corpus_dir)


def test_drops_junk_near_duplicates_and_contaminated_documents_before_packing(
    spark, corpus, scratch_dir
):
    pieces = corpus_pipeline.run_pipeline(spark, corpus).collect()
    assert {piece["doc_id"] for piece in pieces} == {*range(40), 70, 71, 72}
    assert len(list(scratch_dir.iterdir())) == 1


def test_line_dedup_updates_text_and_char_count(spark, corpus):
    docs_df = spark.read.parquet(f"{corpus}/documents.parquet")
    rows = corpus_pipeline.dedup_lines(spark, docs_df, corpus).collect()
    assert {row["doc_id"]: row["text"] for row in rows} == DOCUMENTS | {
        71: generate_prose(71, 100)
    }
    assert all(row["n_chars"] == len(row["text"]) for row in rows)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, corpus, name, stage):
    passthrough_columns = {
        column: F.lit("mine")
        for column in ("score", "kept_text", "items", "fingerprint")
    }
    docs_df = make_documents_df(spark, make_edge_case_documents()).withColumns(
        passthrough_columns | {"n_chars": F.lit(None).cast("long")}
    )
    result_df = stage(spark, materialize(docs_df), corpus)
    if name == "packing":
        assert result_df.filter("start = 0").count() == len(make_edge_case_documents())
    else:
        assert result_df.dtypes == docs_df.dtypes
        rows = result_df.collect()
        # SimHash dedup drops four rows: three of the four null or blank texts, and one duplicate.
        assert len(rows) == len(make_edge_case_documents()) - 4 * (
            name == "simhash_near_dedup"
        )
        assert all(
            row[column] == "mine"
            for row in rows
            for column in (*COLLIDING_COLUMNS, *passthrough_columns)
        )
    assert stage(spark, materialize(docs_df.limit(0)), corpus).collect() == []
