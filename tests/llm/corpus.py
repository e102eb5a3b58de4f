"""Small synthetic corpora for tests."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "ba de ki lo mu na pe ri so tu va ze ché ßo ña".split()
VOCABULARY = [a + b + c for a in SYLLABLES for b in SYLLABLES for c in SYLLABLES]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key",
    "found",
    "count",
    "row",
    "features",
    "label",
    "size",
    "first",
    "part",
    "rank",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "one",
    "\n\nlines\r\n  with\tspace \n",
    "émoji 🙂🙂 日本語 e\u0301 \u00a0no\u2003break\u2028 \x00 \x1c",
    "a" * 5000,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    rng: random.Random, n_words: int, n_distinct: int = len(VOCABULARY)
) -> str:
    return " ".join(rng.choices(VOCABULARY[:n_distinct], k=n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply `n_edits` random word substitutions, insertions or deletions to `text`."""
    words = text.split(" ")
    for _ in range(n_edits):
        position = rng.randrange(len(words) + 1)
        n_removed, n_added = rng.choice([(1, 1), (0, 1), (1, 0)])
        words[position : position + n_removed] = rng.choices(VOCABULARY, k=n_added)
    return " ".join(words)


def table(
    spark: SparkSession, rows: Iterable[tuple], **types: pa.DataType
) -> DataFrame:
    """Create a DataFrame with three partitions and extra columns to test for name collisions."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(types, row)) for row in rows], pa.schema(types)
    )
    extra_columns = {
        name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in types
    }
    return spark.createDataFrame(arrow_table).repartition(3).withColumns(extra_columns)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def labels(
    spark: SparkSession, rows: Iterable[tuple[int | None, int | None]]
) -> DataFrame:
    return table(spark, rows, doc_id=pa.int64(), label=pa.int32())


def has_extra_columns(rows: Iterable) -> bool:
    return all(row[name] == "extra" for row in rows for name in CONFLICTING_COLUMNS)
