"""Helpers for comparing results with DuckDB reference queries and with each other."""

from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfcast.sources.schemas import TABLES

SOURCE_TABLES = (*TABLES, "sales_wide")


def connect(
    data_dir: str, tables: Iterable[str] = SOURCE_TABLES
) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each of `tables` that exists in `data_dir`."""
    connection = duckdb.connect()
    for name in tables:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{pattern}')"
            )
    return connection


def run_sql(
    data_dir: str, query: str, tables: Iterable[str] = SOURCE_TABLES
) -> pa.Table:
    with connect(data_dir, tables) as connection:
        return connection.sql(query).to_arrow_table()


def _sort_rows(table: pa.Table) -> pa.Table:
    fields = [field for field in table.schema if not pa.types.is_nested(field.type)]
    fields.sort(key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields])


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert equal columns, types and rows in any row order. Floats match within `tolerance`."""
    actual, expected = (
        _sort_rows(data.toArrow() if isinstance(data, DataFrame) else data)
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_nested(actual_col.type):
            assert actual_col.to_pylist() == expected_col.to_pylist(), name
            continue
        assert actual_col.type == expected_col.type, name
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=tolerance, atol=tolerance, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            pairs = zip(actual.to_pylist(), expected.to_pylist())
            actual_row, expected_row = next(
                pair for pair in pairs if pair[0][name] != pair[1][name]
            )
            raise AssertionError(f"{name} differs: {actual_row} is not {expected_row}")


def assert_rows(
    actual: DataFrame, expected: Iterable[dict], tolerance: float = 1e-9
) -> None:
    """Run `assert_same_rows` against dicts. Missing keys become null; extra keys are ignored."""
    table = actual.toArrow()
    nullable_schema = pa.schema([field.with_nullable(True) for field in table.schema])
    assert_same_rows(
        table, pa.Table.from_pylist(list(expected), schema=nullable_schema), tolerance
    )


def to_pandas(data: DataFrame | pa.Table) -> pd.DataFrame:
    return (data.toArrow() if isinstance(data, DataFrame) else data).to_pandas()


def rmse(predicted: pd.Series | float, actual: pd.Series) -> float:
    """Compute the root mean squared error, ignoring missing values."""
    return float(np.sqrt(np.square(predicted - actual).mean()))


def naive_rmse(data_dir: str, holdout: pd.DataFrame) -> float:
    """Compute the RMSE of carrying forward each series' last non-null demand before the holdout."""
    query = f"""
        SELECT id, arg_max(demand, date) AS demand FROM demand_panel
        WHERE date < '{holdout.date.min()}' GROUP BY id"""
    last_demand = to_pandas(run_sql(data_dir, query)).set_index("id").demand
    return rmse(holdout.id.map(last_demand).fillna(0), holdout.demand)
