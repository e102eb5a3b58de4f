"""Tests for the corpus pipeline. The toxic term and the credential are synthetic test data."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import corpus_pipeline
from shelfcast.llm.tables import SCHEMAS, read_corpus_table
from shelfcast.sources.stored import StoredTable, store
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    apply_random_edits,
    has_extra_columns,
    generate_text,
)

RNG = random.Random(26)
CLEAN = [generate_text(RNG, 200) for _ in range(60)]
TOXIC = [
    f"{generate_text(RNG, 30)} snollygoster {generate_text(RNG, 30)}" for _ in range(21)
]
UNIQUE_LINE = generate_text(RNG, 30)
TEXTS = {
    **dict(enumerate(CLEAN)),
    **dict(enumerate(TOXIC, 100)),
    200: CLEAN[0],
    201: f"{UNIQUE_LINE}\n{apply_random_edits(RNG, CLEAN[1], 1)}",
    202: f"two words {CLEAN[2]} two more",
    203: "log in with password=opensesame1 please",
    204: None,
    205: "",
    None: generate_text(RNG, 20_000),
}


def _write(directory, **tables) -> str:
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        pq.write_table(
            pa.Table.from_pylist(rows, schema), directory / f"{name}.parquet"
        )
    return str(directory)


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    doc_rows = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in [*TEXTS.items(), (3, CLEAN[3])]
    ]
    label_rows = [
        {"doc_id": doc_id, "toxic": doc_id // 100}
        for doc_id in (*range(50), *range(100, 120))
    ]
    return _write(tmp_path, documents=doc_rows, labels=label_rows)


def test_each_stage_produces_expected_output(spark, data_dir, output):
    docs_df = read_corpus_table(spark, data_dir, "documents")
    docs_df = docs_df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))
    input_dtypes, rows_by_stage = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = store(stage(spark, docs_df, data_dir), f"{output}/{name}")
        rows_by_stage[name] = docs_df.collect()
    id_sets = [
        set(TEXTS),
        *({row.doc_id for row in rows} for rows in rows_by_stage.values()),
    ]
    dropped_ids = [before - after for before, after in zip(id_sets, id_sets[1:])]
    assert dropped_ids == [set(range(100, 121)), {200}, {202}, set(), set()]
    cleaned_rows = rows_by_stage["secret_scan"]
    changed_texts = {
        row.doc_id: row.text for row in cleaned_rows if row.text != TEXTS[row.doc_id]
    }
    assert changed_texts == {201: UNIQUE_LINE, 203: "log in with [SECRET] please"}
    assert len(cleaned_rows) == len(id_sets[-1]) and has_extra_columns(cleaned_rows)
    assert all(
        row.n_chars == len(row.text) for row in cleaned_rows if row.text is not None
    )
    assert [
        row.length
        for row in rows_by_stage["best_fit_packing"]
        if row.doc_id in (204, 205)
    ] == [1, 1]


def test_pipeline_handles_empty_corpus(spark, tmp_path, output):
    data_dir = _write(tmp_path, documents=[], labels=[])
    assert corpus_pipeline.run(spark, data_dir, output_dir=output).collect() == []
    assert all(
        StoredTable(spark, f"{output}/{name}").exists()
        for name, _ in corpus_pipeline.STAGES
    )
