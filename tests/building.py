"""Helpers for building, writing and reading test source tables."""

import datetime as dt
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from shelfcast.sources import schemas

FIRST_DAY = dt.date(2019, 12, 7)
N_WIDE_DAYS = 420


def day(number: int) -> dt.date:
    """Return the date for a 1-based day number."""
    return FIRST_DAY + dt.timedelta(days=number - 1)


def week(number: int) -> int:
    return 12000 + (number - 1) // 7


def make_series_ids(
    item: str, store: str = "TX_1", department: str = "HOBBIES_2"
) -> dict:
    return {
        "id": f"{item}_{store}",
        "item_id": item,
        "dept_id": department,
        "cat_id": department.partition("_")[0],
        "store_id": store,
        "state_id": store.partition("_")[0],
    }


def make_panel_rows(
    series_ids: dict, demands: Sequence, prices: Sequence = (), first: int = 1
) -> list[dict]:
    """Build daily rows for one series, starting on day `first`. Omitted prices default to 2.5."""
    return [
        {
            **series_ids,
            "day": f"d_{first + offset}",
            "demand": demand,
            "date": day(first + offset),
            "wm_yr_wk": week(first + offset),
            "snap_tx": int(day(first + offset).day <= 10),
            "sell_price": prices[offset] if offset < len(prices) else 2.5,
        }
        for offset, demand in enumerate(demands)
    ]


def write_rows(path: Path, table_name: str, rows: Iterable[dict]) -> None:
    """Write one Parquet file for a source table. Missing fields are written as null."""
    schema = (
        schemas.sales_wide(N_WIDE_DAYS)
        if table_name == "sales_wide"
        else schemas.TABLES[table_name]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema=to_arrow_schema(schema)), path
    )


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    for name, rows in tables.items():
        write_rows(folder / f"{name}.parquet", name, rows)
    return str(folder)


def count_written_rows(folder: str) -> int:
    """Count the rows in all Parquet part files under `folder`, including superseded files."""
    return sum(
        pq.read_metadata(path).num_rows for path in Path(folder).rglob("part-*.parquet")
    )


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
