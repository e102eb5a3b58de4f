"""Readers for the source tables.

A data directory holds each table as `<name>.parquet` or `<name>.csv` (a single file or a directory
of files), or as a stored table `<name>`, so one job's output directory can be the next job's input.
Types are always declared, which avoids a schema inference pass over the data.
"""

import re
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfcast.sources import files, schemas
from shelfcast.sources.sizing import size_tasks
from shelfcast.sources.stored import StoredTable


def read_csv(spark: SparkSession, path: str, schema: StructType | None) -> DataFrame:
    """Read source CSV files, failing on any header or value that does not match `schema`."""
    return spark.read.csv(
        path,
        schema=schema,
        header=True,
        escape='"',
        enforceSchema=False,
        mode="FAILFAST",
    )


def table_bytes(spark: SparkSession, data_dir: str, name: str) -> int:
    """Return the total size in bytes of a source table's files, or 0 if it has none."""
    for path in (f"{data_dir}/{name}.parquet", f"{data_dir}/{name}.csv"):
        if files.exists(spark, path):
            return files.get_folder_size(spark, path)
    paths = StoredTable(spark, f"{data_dir}/{name}").paths()
    return sum(files.get_folder_size(spark, path) for path in paths)


def _read(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | None
) -> DataFrame:
    if name == "demand_panel":
        size_tasks(spark, table_bytes(spark, data_dir, name))
    parquet_path = f"{data_dir}/{name}.parquet"
    csv_path = f"{data_dir}/{name}.csv"
    if not files.exists(spark, parquet_path):
        if files.exists(spark, csv_path):
            return read_csv(spark, csv_path, schema)
        if (table := StoredTable(spark, f"{data_dir}/{name}")).exists():
            df = table.read()
            return df if schema is None else df.select(*schema.names).to(schema)
    return spark.read.load(parquet_path, format="parquet", schema=schema)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table as stored, without deduplication."""
    return _read(spark, data_dir, name, schemas.TABLES[name])


def read_partial_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table, filling any columns missing from its files with nulls."""
    schema = schemas.TABLES[name]
    columns = map(str.lower, _read(spark, data_dir, name, None).columns)
    present_fields = [schema[column] for column in columns if column in schema.names]
    return _read(spark, data_dir, name, StructType(present_fields)).to(schema)


def read_sales_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the wide sales table.

    It gains a column every day, so the number of day columns is taken from the files. The types
    are still declared.
    """
    columns = _read(spark, data_dir, "sales_wide", None).columns
    n_days = sum(
        1 for column in columns if re.fullmatch(rf"{schemas.DAY_PREFIX}\d+", column)
    )
    return _read(spark, data_dir, "sales_wide", schemas.sales_wide(n_days))


def read_series_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only the ID columns of every series in the wide sales table."""
    return read_sales_wide(spark, data_dir).select(*schemas.ID_COLUMNS)


class RawSources(NamedTuple):
    """The three source tables used to build a panel."""

    sales_wide: DataFrame
    retail_calendar: DataFrame
    sell_prices: DataFrame


def read_raw_sources(spark: SparkSession, data_dir: str) -> RawSources:
    return RawSources(
        read_sales_wide(spark, data_dir),
        read_table(spark, data_dir, "retail_calendar"),
        read_table(spark, data_dir, "sell_prices"),
    )


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scoring requests as distinct (`request_id`, `body`) pairs."""
    return (
        read_table(spark, data_dir, "score_requests")
        .select("request_id", "body")
        .distinct()
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read a source table's Parquet files as a stream."""
    # The file source requires a directory or a glob. A glob also matches single-file tables.
    return (
        spark.readStream.schema(schemas.TABLES[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{data_dir}/{{{name}.parquet}}")
    )
