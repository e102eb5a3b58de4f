"""Tests for the compression and sort order that keep large published datasets small on disk."""

import csv
import gzip
from itertools import groupby
from pathlib import Path

import pyarrow.parquet as pq

from shelfcast.plans import datasets
from tests.building import day, make_panel_rows, make_series_ids, write_tables
from tests.comparing import assert_same_rows, to_pandas


def _read_gzipped_rows(output_dir: str) -> list[dict]:
    assert not list(Path(output_dir).rglob("*.csv"))
    rows = []
    for path in Path(output_dir).rglob("*.csv.gz"):
        with gzip.open(path, "rt", newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def test_large_feature_sets_are_gzipped_csv(spark, awkward_data, output, monkeypatch):
    uncompressed_df = datasets.publish_feature_sets(spark, awkward_data)
    monkeypatch.setattr(datasets, "PLAIN_CSV_PANEL_BYTES", 0)
    gzipped_df = datasets.publish_feature_sets(spark, awkward_data, output_dir=output)
    assert_same_rows(gzipped_df, uncompressed_df)
    assert (
        len(_read_gzipped_rows(output)) == to_pandas(uncompressed_df).n_rows.sum() > 0
    )


def test_large_forecast_dataset_is_gzipped_csv(
    spark, awkward_data, output, monkeypatch
):
    uncompressed_df = datasets.publish_forecast_dataset(spark, awkward_data)
    monkeypatch.setattr(datasets, "PLAIN_CSV_PANEL_BYTES", 0)
    gzipped_df = datasets.publish_forecast_dataset(
        spark, awkward_data, output_dir=output
    )
    assert_same_rows(gzipped_df, uncompressed_df)
    assert len(_read_gzipped_rows(output)) == uncompressed_df.count() > 0


def test_round_splits_store_each_series_contiguously_in_date_order(
    spark, tmp_path, output
):
    rows = [
        row
        for item in "abc"
        for row in make_panel_rows(make_series_ids(item), [1] * 150)
    ]
    data_dir = write_tables(
        tmp_path, demand_panel=sorted(2 * rows, key=lambda row: row["day"])
    )
    datasets.multi_round_splits(spark, data_dir, output_dir=output)
    date_runs = []
    for path in Path(output).rglob("round_no=3/set_name=train/*.parquet"):
        stored = pq.ParquetFile(path).read().to_pylist()
        date_runs += [
            [row["date"] for row in run]
            for _, run in groupby(stored, lambda r: r["id"])
        ]
    assert date_runs == [list(map(day, range(1, 123)))] * 3
