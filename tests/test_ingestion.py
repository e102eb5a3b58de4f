"""Tests for CSV and batch feed ingestion."""

import datetime as dt
from collections import defaultdict

import pytest

from shelfcast.definitions import get_sql_definitions
from shelfcast.operators.features import history_features
from shelfcast.plans import ingestion
from shelfcast.sources.stored import StoredTable
from tests import awkward, by_hand
from tests.building import day, read_rows, count_written_rows, write_tables
from tests.comparing import assert_rows, assert_same_rows, run_sql


def test_csv_validation_and_casting_match_reference(spark, any_data):
    expected = by_hand.parse_panel_lines(read_rows(any_data, "panel_csv_lines"))
    assert_rows(ingestion.ingest_panel_csv(spark, any_data), expected)


def test_csv_ingestion_is_idempotent(spark, awkward_data, output):
    for _ in range(2):
        ingestion.ingest_panel_csv(spark, awkward_data, output_dir=output)
    lines = by_hand.parse_panel_lines(read_rows(awkward_data, "panel_csv_lines"))
    rejected_lines = [
        line | {"reason": line["status"]} for line in lines if line["status"] != "ok"
    ]
    assert len({line["reason"] for line in rejected_lines}) == 4
    assert_rows(StoredTable(spark, f"{output}/rejected_lines").read(), rejected_lines)
    valid_lines = [line for line in lines if line["status"] == "ok"]
    assert_rows(StoredTable(spark, f"{output}/ingested_panel").read(), valid_lines)


def _infer_type(values: list[str]) -> str:
    type_checks = {
        "empty": lambda _: False,
        "integer": by_hand.is_integer,
        "float": by_hand.is_decimal,
        "date": by_hand.real_date,
    }
    return next(
        (name for name, check in type_checks.items() if all(map(check, values))),
        "string",
    )


def test_inferred_column_types_match_reference(spark, any_data):
    headers, records = {}, defaultdict(list)
    for line in read_rows(any_data, "panel_csv_lines"):
        file, text = (line["folder"], line["file_name"]), line["line"].removesuffix(
            "\r"
        )
        if line["line_no"] == 1:
            headers[file] = text and by_hand.split_fields(text.removeprefix("\ufeff"))
        elif text and (fields := by_hand.split_fields(text)):
            records[file].append(fields)
    expected = []
    for file, header in headers.items():
        for position, name in enumerate(header or ()):
            cells = [
                fields[position]
                for fields in records[file]
                if len(fields) == len(header)
            ]
            values = list(filter(None, cells))
            expected.append(
                dict(zip(("folder", "file_name"), file))
                | {
                    "column_no": position + 1,
                    "column_name": name,
                    "n_values": len(values),
                }
                | {"inferred_type": _infer_type(values), "n_empty": cells.count("")}
            )
    assert_rows(ingestion.infer_csv_column_types(spark, any_data), expected)


@pytest.mark.parametrize("round_no", [1, 2])
def test_training_file_selection_and_stats_match_reference(
    spark, any_data, output, round_no
):
    lines = read_rows(any_data, "panel_csv_lines")
    expected = []
    for folder in {line["folder"] for line in lines}:
        folder_lines = [line for line in lines if line["folder"] == folder]
        file_names = {line["file_name"] for line in folder_lines}
        name = next(
            (n for n in ("train.csv", f"train_{round_no}.csv") if n in file_names), None
        )
        parsed = by_hand.parse_panel_lines(
            [line for line in folder_lines if line["file_name"] == name]
        )
        valid = [line for line in parsed if line["status"] == "ok"]
        dates = [line["date"] for line in valid]
        last_date = max(dates, default=None)
        expected.append(
            {
                "folder": folder,
                "file_name": name,
                "n_series": len({line["id"] for line in valid}),
            }
            | {"n_rows": len(valid), "n_rejected": len(parsed) - len(valid)}
            | {"first_date": min(dates, default=None), "last_date": last_date}
            | {
                "n_validation": sum(
                    date > last_date - dt.timedelta(days=28) for date in dates
                )
            }
        )
    summary_df = ingestion.load_round_training_file(
        spark, any_data, round_no=round_no, output_dir=output
    )
    assert_rows(summary_df, expected)
    missing_files_df = StoredTable(
        spark, f"{output}/folders_without_training_file"
    ).read()
    assert_rows(
        missing_files_df, [folder for folder in expected if folder["file_name"] is None]
    )


def _write_deliveries(tmp_path) -> list[str]:
    """Write the edge-case feed as two batches plus a replay of the first; return their paths."""
    panel, feed = (awkward.tables()[name] for name in ("demand_panel", "demand_feed"))
    return [
        write_tables(
            tmp_path / f"delivery_{batch_no}", demand_panel=panel, demand_feed=rows
        )
        for batch_no, rows in enumerate((feed[::2], feed[1::2], feed[::2]))
    ]


def test_feed_upsert_is_unaffected_by_batching_and_replay(
    spark, awkward_data, tmp_path, output
):
    for data_dir in _write_deliveries(tmp_path):
        merged_df = ingestion.upsert_demand_feed(spark, data_dir, output_dir=output)
    assert_same_rows(
        merged_df, run_sql(awkward_data, get_sql_definitions()["upsert_demand_feed"])
    )


def test_incremental_refresh_matches_full_rebuild(
    spark, awkward_data, tmp_path, output
):
    for data_dir in _write_deliveries(tmp_path):
        ingestion.refresh_demand_features(spark, data_dir, output_dir=output)
    merged_df = ingestion.upsert_demand_feed(spark, awkward_data).drop(
        "outcome", "feed_id"
    )
    rebuilt_df = history_features().add_to(merged_df)
    stored_df = StoredTable(spark, f"{output}/demand_features").read()
    assert_same_rows(stored_df.select(*rebuilt_df.columns), rebuilt_df)


@pytest.mark.parametrize(
    "job", [ingestion.upsert_demand_feed, ingestion.refresh_demand_features]
)
def test_correction_to_last_day_writes_one_row(spark, tmp_path, output, job):
    panel = awkward.tables()["demand_panel"]
    data_dir = write_tables(tmp_path / "first", demand_panel=panel, demand_feed=[])
    job(spark, data_dir, output_dir=output)
    initial_count = count_written_rows(output)
    correction = {
        "feed_id": 1,
        "received_at": dt.datetime(2030, 1, 1),
        "id": "plain_TX_1",
    }
    correction["date"] = day(awkward.N_PANEL_DAYS)
    job(
        spark,
        write_tables(tmp_path / "second", demand_feed=[correction]),
        output_dir=output,
    )
    assert initial_count > 1000 and count_written_rows(output) == initial_count + 1


def test_batch_feed_quarantines_rows_with_null_keys(
    spark, awkward_data, output, caplog
):
    ingestion.upsert_demand_feed(spark, awkward_data, output_dir=output)
    query = "SELECT DISTINCT * FROM demand_feed WHERE id IS NULL OR date IS NULL"
    null_key_rows = run_sql(awkward_data, query)
    assert_same_rows(
        StoredTable(spark, f"{output}/unkeyed_feed_rows").read(), null_key_rows
    )
    assert f"{len(null_key_rows)} feed rows lack an id or a date" in caplog.text
