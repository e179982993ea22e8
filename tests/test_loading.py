"""Check ingestion from files and from the document store. All records are synthetic."""

import json
import logging

import pytest
from plaudit.sources.document_store import read_collection
from plaudit.streaming.ingest import stream_ingest_lines
from tests.support import (
    assert_same_rows,
    read_rows,
    write_table,
)

MALFORMED_LINES = [
    '{"review_id":"b"}],"x":[1',
    '{"review_id":"a"}],"closed":true} junk',
    '{"review_id":"c"}],"body":[{"_seal":""},{"review_id":"d"}',
    '{"review_id":"e"},{"_seal":""}]}',
    '{"review_id":"e"},{"review_id":"e"}',
    '{"text":"a\\x,"review_id":"e"}',
]
EDGE_CASE_OBJECTS = {
    '{"review_id":"f","funny":{"a":1,"a":2},"useful":2}': ("f", None, 2),
    '{"review_id":"g","reply":{"text":1.5},"text":1e3}': ("g", "1e3", None),
    '{"review_id":"h","text":2.50,"useful":1,"useful":3}': ("h", "2.50", 3),
    '{"review_id":"i","text":"2.5","_seal":{}}': ("i", "2.5", None),
}


def stage_lines(data_dir, lines, dataset="review"):
    rows = (
        {"line_id": i, "dataset": dataset, "line": line} for i, line in enumerate(lines)
    )
    write_table(data_dir, "json_lines", rows)


def normalize_extended_json(value):
    """Unwrap Extended JSON values, drop null fields and stringify numbers for comparison."""
    if isinstance(value, list):
        return [normalize_extended_json(item) for item in value]
    if isinstance(value, dict):
        fields = {
            name: normalize_extended_json(item)
            for name, item in value.items()
            if item is not None
        }
        return next(
            (item for name, item in fields.items() if name.startswith("$")), fields
        )
    return str(value).removesuffix(".0") if isinstance(value, (int, float)) else value


def test_read_collection_falls_back_to_export_and_unwraps_extended_json(spark, site):
    expected = []
    for row in read_rows(site, "collection_docs"):
        if row["dataset"] == "business" and row["document"].endswith("}"):
            stars = json.loads(row["document"]).get("stars")
            stars = next(iter(stars.values())) if isinstance(stars, dict) else stars
            expected.append((row["object_id"], stars and float(stars), None))
        elif row["dataset"] == "business":
            expected.append((None, None, row["document"]))
    documents_df = read_collection(spark, "business", data_dir=site)
    assert_same_rows(
        documents_df.select("_id", "stars", "_corrupt_record").collect(), expected
    )
