import random

import pyarrow.parquet as pq
import pytest

from plaudit.llm.line_dedup import LineIndex, drop_repeated_lines
from plaudit.llm.queries import dedup_lines
from plaudit.llm.queries_sql import LINE_DEDUP_SQL
from plaudit.storage.folders import Folder
from tests.llm.support import (
    ascii_lower,
    assert_rows,
    make_documents_df,
    make_edge_case_documents,
    generate_prose,
)
from tests.support import assert_matches_sql, physical_plan, stopped_at

COLUMNS = ["doc_id", "kept_text", "n_lines", "n_dropped"]


def brute_force(documents) -> list[tuple]:
    """Return the expected line deduplication result for documents arriving in the given order."""
    first_doc_by_line, rows = {}, []
    for doc_id, text in documents:
        lines, kept_lines = (text or "").split("\n"), []
        for line in lines:
            key = ascii_lower(line.strip(" \t\n\v\f\r"))
            if len(key) < 10 or first_doc_by_line.setdefault(key, (doc_id, text)) == (
                doc_id,
                text,
            ):
                kept_lines.append(line)
        rows.append(
            (
                doc_id,
                text and "\n".join(kept_lines),
                len(lines),
                len(lines) - len(kept_lines),
            )
        )
    return rows


def make_documents_with_shared_lines(doc_ids) -> list[tuple[int, str]]:
    lines = [generate_prose(seed, 5) for seed in range(60)] + [
        "",
        "ninechars",
        "é" * 9,
        "É" * 10,
        "é" * 10,
    ]
    lines += [
        "A common footer",
        " a COMMON footer\r",
        "\va common footer\f",
        "a common footer\xa0",
    ]
    return [
        (doc_id, "\n".join(random.Random(doc_id).choices(lines, k=8)))
        for doc_id in doc_ids
    ]


@pytest.mark.parametrize("batches", [1, 5])
def test_keeps_duplicate_lines_only_in_first_document(spark, batches):
    documents = (
        make_edge_case_documents()
        + make_documents_with_shared_lines(range(80))
        + [(None, "A COMMON FOOTER")]
    )
    documents += [(950, make_edge_case_documents()[-1][1] + "\nits own last line")]
    documents.sort(key=lambda document: (document[0] is not None, document[0] or 0))
    result_df = drop_repeated_lines(
        make_documents_df(spark, documents[::-1]), batches=batches, fanout=2
    )
    assert_rows(result_df, COLUMNS, brute_force(documents))


def test_index_compacts_reopens_and_recovers_from_interruption(spark, tmp_path):
    def open_index() -> LineIndex:
        return LineIndex(Folder(spark, str(tmp_path)), fanout=2)

    batches = [
        make_documents_with_shared_lines(range(first_id, first_id + 4))
        for first_id in (50, 40, 30, 20, 10)
    ]
    expected = brute_force(document for batch in batches for document in batch)
    for i, batch in enumerate(batches):
        if i == 2:
            with stopped_at(str(tmp_path), committed=True):
                open_index().deduplicate(make_documents_df(spark, batch))
        result_df = open_index().deduplicate(make_documents_df(spark, batch))
        assert_rows(result_df, COLUMNS, expected[4 * i : 4 * i + 4])

    runs = open_index().runs()
    assert [(run.level, run.batches) for run in runs] == [(1, 2), (2, 4)]
    assert all(len(run.read().inputFiles()) <= run.buckets for run in runs)
    for file in tmp_path.glob("*/*.parquet"):
        hashes = pq.read_table(file)["line_hash"].to_pylist()
        assert hashes == sorted(set(hashes))
    newer_df, older_df = (run.read() for run in runs)
    plan = physical_plan(
        newer_df.join(older_df.hint("merge"), "line_hash", "left_anti")
    )
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert not [
        table for table in spark.catalog.listTables() if "line_run" in table.name
    ]


def test_handles_empty_input(spark):
    assert drop_repeated_lines(make_documents_df(spark, [])).collect() == []


def test_report_matches_reference_sql(spark, site):
    assert_matches_sql(dedup_lines(spark, site), site, LINE_DEDUP_SQL)
