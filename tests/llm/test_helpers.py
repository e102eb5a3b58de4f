"""Tests for array expressions, batching, sampling and connected components."""

import random
import re
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfcast.llm import batches
from shelfcast.llm.arrays import find_all, prefix_scan
from shelfcast.llm.components import connected_components
from shelfcast.llm.joins import BROADCAST_SETTING, broadcast_if_small
from shelfcast.llm.samples import bounded_sample, labelled_examples
from shelfcast.llm.tables import read_corpus_table
from shelfcast.llm.words import WordCache, Words
from tests.llm import by_hand
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    labels,
    generate_text,
    table,
    split_words,
)


def test_prefix_scan_accumulates_across_block_boundaries(spark):
    rng = random.Random(1)
    arrays = [
        rng.choices(range(1000), k=size) for size in (0, 1, 255, 256, 257, 512, 3000)
    ]
    df = table(spark, zip(arrays), values=pa.list_(pa.int32()))
    scans_df = df.select(
        "values", prefix_scan(df["values"]), prefix_scan(df["values"], F.greatest)
    )
    for values, prefix_sums, prefix_maxima in scans_df.collect():
        assert prefix_sums == list(accumulate(values, initial=0))
        assert prefix_maxima == list(accumulate(values, max, initial=0))


def test_find_all_returns_code_point_offsets(spark):
    texts = ["", "none", "12", "🙂1🙂22é333", "1 " * 2000]
    matches_df = documents(spark, enumerate(texts)).select(
        "text", find_all(F.col("text"), F.lit("[0-9]+"))
    )
    for text, matches in matches_df.collect():
        assert matches == [
            (match[0], *match.span()) for match in re.finditer("[0-9]+", text)
        ]


def test_split_text_batches_keeps_texts_intact(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_SIZE", 10)
    slices = list(
        batches.split_text_batches([pa.record_batch({"text": EDGE_CASE_TEXTS * 2})])
    )
    assert len(slices) > 4
    assert [
        text for batch in slices for text in batch["text"].to_pylist()
    ] == EDGE_CASE_TEXTS * 2


@pytest.mark.parametrize("max_bytes", [0, 500, 1 << 20])
def test_word_cache_results_are_independent_of_capacity(max_bytes):
    def encode_utf8(words: pa.Array) -> pa.ListArray:
        return pa.array(
            [list(word.encode()) for word in words.to_pylist()], pa.list_(pa.uint8())
        )

    rng = random.Random(2)
    cache = WordCache(encode_utf8, max_bytes)
    for texts in (
        EDGE_CASE_TEXTS,
        [None],
        *([generate_text(rng, 40, 60)] * 2 for _ in range(5)),
    ):
        values, offsets = cache.expand(Words.of(pa.array(texts, pa.string())))
        decoded = [
            values[start:end].tobytes().decode()
            for start, end in zip(offsets, offsets[1:])
        ]
        assert decoded == ["".join(split_words(text)) for text in texts]


def test_broadcasts_only_tables_within_size_threshold(spark, configure):
    configure(BROADCAST_SETTING, "1000")
    small_df, large_df = (
        broadcast_if_small(spark.range(n), row_bytes=10) for n in (100, 101)
    )
    assert "broadcast" in small_df._jdf.queryExecution().analyzed().toString()
    assert "broadcast" not in large_df._jdf.queryExecution().analyzed().toString()


def test_bounded_sample_is_independent_of_partitioning(spark):
    first, second = (
        bounded_sample(spark.range(0, 5000, 1, n), 40).collect() for n in (1, 7)
    )
    assert len(first) == 40 and first == second


def test_labelled_examples_require_one_distinct_valid_label(spark):
    label_rows = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (4, 7),
        (None, 1),
        (5, 0),
        (99, 1),
    ]
    docs_df = documents(
        spark, [(None, "x"), *((doc_id, "x" * doc_id) for doc_id in range(1, 7))]
    )
    examples_df = labelled_examples(
        docs_df, labels(spark, label_rows), F.length("text"), 10
    )
    assert sorted(examples_df.collect()) == [(1, 1, 1), (5, 5, 0)]


def test_connected_components_merge_across_tasks(spark):
    rng = random.Random(3)
    chain = [(node, node + 1) for node in range(299)]
    star = [(300, leaf) for leaf in range(301, 600)]
    random_edges = [
        (rng.randrange(600, 900), rng.randrange(600, 900)) for _ in range(150)
    ]
    edges = chain + star + random_edges + star[:5]
    edges_df = table(spark, edges, a=pa.int64(), b=pa.int64())
    rows = connected_components(edges_df, links_per_task=200).collect()
    assert sorted(row.node for row in rows) == sorted(
        {node for edge in edges for node in edge}
    )
    expected = by_hand.components(900, edges)
    assert all(expected[node] == expected[component] for node, component in rows)
    assert len({row.component for row in rows}) == len(
        {expected[row.node] for row in rows}
    )


def test_map_partitions_limits_batch_size(spark):
    df = spark.range(200, numPartitions=1).select(
        F.repeat(F.lit("x"), 100_000).alias("text")
    )
    sizes_df = batches.map_partitions(
        df, lambda batch_iter: ({"n": [batch.nbytes]} for batch in batch_iter), "n long"
    )
    assert sizes_df.agg(F.max("n")).first()[0] < 2 * batches.SLICE_SIZE


def test_read_corpus_table_conforms_columns_and_types_to_schema(spark, tmp_path):
    columns = {
        "key": ["extra"],
        "text": ["a"],
        "doc_id": pa.array([1], pa.int32()),
        "lang": [None],
    }
    pq.write_table(pa.table(columns), tmp_path / "documents.parquet")
    df = read_corpus_table(spark, str(tmp_path), "documents")
    assert df.collect() == [(1, "a", None, None, None)] and df.dtypes[0] == (
        "doc_id",
        "bigint",
    )
