"""Corpus table readers and tokenizer path resolution."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table and cast it to its declared schema, dropping any extra columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet").to(
        StructType.fromDDL(SCHEMAS[name])
    )


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read `doc_id` and `label_col`, aliased to `label`, from the labels table."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.select("doc_id", F.col(label_col).alias("label"))


def resolve_tokenizer_path(path: str) -> str:
    """Resolve a relative path against `TOKENIZER_DIR`; return an absolute path unchanged."""
    return (
        path if os.path.isabs(path) else os.path.join(os.environ["TOKENIZER_DIR"], path)
    )
