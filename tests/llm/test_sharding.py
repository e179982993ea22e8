import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from plaudit.llm.queries import shard_documents
from plaudit.llm.sharding import fisher_yates, shuffle_into_shards, write_shards
from plaudit.llm.steps import with_random_key
from plaudit.storage.folders import Folder
from tests.llm.support import assert_rows, make_documents_df, make_edge_case_documents


def doc_ids_in_shard_order(rows) -> list:
    return [
        row["doc_id"]
        for row in sorted(rows, key=lambda row: (row["shard"], row["slot"]))
    ]


def assert_balanced_and_contiguous(rows, num_shards: int) -> None:
    slots_by_shard = [
        sorted(row["slot"] for row in rows if row["shard"] == shard)
        for shard in range(num_shards)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert sum(map(len, slots_by_shard)) == len(rows)
    assert max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1


def test_fisher_yates_permutations_are_uniform():
    rng = np.random.default_rng(1)
    counts = Counter(tuple(fisher_yates(3, rng)) for _ in range(12_000))
    assert len(counts) == 6 and all(1850 < count < 2150 for count in counts.values())


def test_shuffle_of_duplicate_texts_depends_on_seed_not_partitioning(spark):
    docs_df = make_documents_df(spark, [(doc_id, "one text") for doc_id in range(1003)])
    rows = shuffle_into_shards(docs_df, bucket_bytes=4000).collect()
    assert_balanced_and_contiguous(rows, 8)
    order = doc_ids_in_shard_order(rows)
    assert sorted(order) == list(range(1003))
    assert abs(np.corrcoef(order, range(1003))[0, 1]) < 0.1
    assert (
        doc_ids_in_shard_order(
            shuffle_into_shards(docs_df.repartition(5), bucket_bytes=4000).collect()
        )
        == order
    )
    assert (
        doc_ids_in_shard_order(
            shuffle_into_shards(docs_df, seed=1, bucket_bytes=4000).collect()
        )
        != order
    )


def test_heavily_duplicated_rows_do_not_cause_skew(spark):
    documents = [(7, "again")] * 500 + [(None, None)] * 300 + [(8, "once")]
    docs_df = make_documents_df(spark, documents)
    assert with_random_key(docs_df, seed=0).select("draw").distinct().count() == len(
        documents
    )
    assert_rows(
        sharded_df := shuffle_into_shards(docs_df), ["doc_id", "text"], documents
    )
    assert_balanced_and_contiguous(sharded_df.collect(), 8)


def test_write_shards_round_trips_edge_case_rows(spark, tmp_path):
    docs_df = make_documents_df(spark, make_edge_case_documents()).withColumn(
        "shard", F.lit("stale")
    )
    written_df = write_shards(docs_df, Folder(spark, str(tmp_path)), shards=3)
    assert_rows(written_df, ["doc_id", "text"], make_edge_case_documents())
    assert_balanced_and_contiguous(written_df.collect(), 3)
    files = list(tmp_path.glob("*/shard=*/*.parquet"))
    assert files
    for file in files:
        assert (np.diff(pq.ParquetFile(file).read()["slot"]) == 1).all()


def test_fewer_rows_than_shards(spark, tmp_path):
    assert_balanced_and_contiguous(
        shuffle_into_shards(make_documents_df(spark, [(1, "a"), (2, None)])).collect(),
        8,
    )
    assert (
        write_shards(make_documents_df(spark, []), Folder(spark, str(tmp_path))).count()
        == 0
    )


def test_report_lists_every_document(spark, tiny_site, sample_documents):
    rows = shard_documents(spark, tiny_site).collect()
    assert_balanced_and_contiguous(rows, 8)
    assert sorted(row[:4] for row in rows) == [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows")
        for doc_id, text in sorted(sample_documents)
    ]
