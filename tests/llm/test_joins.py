"""Tests for joins that prefilter unmatched rows before the shuffle, against standard joins."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfcast.llm import joins
from shelfcast.llm.joins import (
    BROADCAST_SETTING,
    document_key,
    join_sparse,
    lookup_join_documents,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, has_extra_columns

# Broadcast limits that fit nothing, an undersized filter, a full-size filter, and the whole table.
LIMITS = (-1, 500, 5000, 1 << 20)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_result_is_independent_of_broadcast_limit(spark, configure, how):
    df = spark.range(3000).select(
        F.nullif(F.col("id") % 2000, F.lit(10)).alias("key"), "id"
    )
    lookup_df = spark.range(0, 2500, 10).select(
        F.nullif(F.col("id") % 2400, F.lit(20)).alias("key"), F.col("id").alias("value")
    )
    expected = Counter(df.join(lookup_df, "key", how).collect())
    for limit in LIMITS:
        configure(BROADCAST_SETTING, str(limit))
        assert Counter(join_sparse(df, lookup_df, "key", 40, how).collect()) == expected


def test_prefilter_excludes_most_unmatched_rows_from_shuffle(spark, configure):
    configure(BROADCAST_SETTING, "20000")
    df = spark.range(50_000)
    lookup_df = spark.range(0, 50_000, 50)
    _, candidates_df, unmatched_df = joins._prefilter_join(
        df, F.col("id"), lookup_df, "id", row_bytes=40
    )
    assert 1000 <= candidates_df.count() < 2000
    assert candidates_df.count() + unmatched_df.count() == 50_000


@pytest.mark.parametrize("limit", [-1, 200, 1 << 20])
def test_lookup_join_handles_edge_case_ids_and_texts(spark, configure, limit):
    configure(BROADCAST_SETTING, str(limit))
    lookup_rows = [(None, None), (None, "a"), (1, None), (1, "a"), (2, "")]
    input_rows = [
        *lookup_rows,
        *lookup_rows,
        (None, "b"),
        (1, "b"),
        *enumerate(EDGE_CASE_TEXTS, 10),
    ]
    lookup_df = documents(spark, lookup_rows).select(document_key().alias("key"))
    joined, match_col = lookup_join_documents(
        documents(spark, input_rows), lookup_df, row_bytes=128
    )
    joined = joined.withColumn("has_partner", match_col.isNotNull()).collect()
    assert Counter(
        (row.doc_id, row.text, row.has_partner) for row in joined
    ) == Counter((*row, row in lookup_rows) for row in input_rows)
    assert has_extra_columns(joined)


@pytest.mark.parametrize("limit", [-1, 0, 1 << 20])
def test_empty_lookup_table_returns_no_rows(spark, configure, limit):
    configure(BROADCAST_SETTING, str(limit))
    assert join_sparse(spark.range(5), spark.range(0), "id", 40).collect() == []
