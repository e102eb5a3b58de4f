"""Partition tuning that keeps task size constant as the panel grows.

Spark sizes tasks by compressed bytes. A panel repeats its identifiers for every day, so a row that
takes six bytes in Parquet takes over two hundred in a sort or a hash table. With Spark's default
partition sizes, a task would get tens of millions of rows, fill its memory and spill.
"""

import math
import re

from pyspark.sql import SparkSession

# Target compressed bytes per task, roughly a million panel rows.
TASK_BYTES = 8 * 2**20

# Skip tuning for tables that fit in at most this many tasks.
_FEW_TASKS = 4

_ENABLED_KEY = "spark.shelfcast.sizeTasks"
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_TASK_SIZE_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)


def _parse_bytes(size: str) -> int:
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)


def size_tasks(spark: SparkSession, table_bytes: int) -> None:
    """Raise scan and shuffle parallelism to suit a panel of `table_bytes`; never lower it.

    Adaptive query execution coalesces the partitions of small shuffles again. Set
    `spark.shelfcast.sizeTasks` to false to leave the session config unchanged.
    """
    n_tasks = math.ceil(table_bytes / TASK_BYTES)
    if n_tasks <= _FEW_TASKS or spark.conf.get(_ENABLED_KEY, "true").lower() == "false":
        return
    for key in _TASK_SIZE_KEYS:
        spark.conf.set(key, min(_parse_bytes(spark.conf.get(key)), TASK_BYTES))
    configured_partitions = spark.conf.get(
        _INITIAL_PARTITIONS_KEY, spark.conf.get("spark.sql.shuffle.partitions")
    )
    # Use twice the number of scan tasks, since rows get wider when features are added.
    spark.conf.set(
        _INITIAL_PARTITIONS_KEY, max(int(configured_partitions), 2 * n_tasks)
    )
