"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. All but the
last preserve the input columns, recomputing `n_chars` if the text may have changed. Null and empty
texts pass every filter and are packed as a single end token. The third stage deduplicates rows with
non-blank text. Extra columns pass through regardless of name, and empty input produces empty
output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.jaccard import JaccardJoin
from shelfcast.llm.jobs import TOXICITY_THRESHOLD, fit_toxicity, place_documents
from shelfcast.llm.joins import unique_column_name
from shelfcast.llm.line_dedup import LineDedup
from shelfcast.llm.secret_scan import redact_secrets
from shelfcast.llm.tables import read_corpus_table
from shelfcast.sources.stored import store
from shelfcast.sources.workspace import resolve_output_dir


def _has_non_blank_text() -> Column:
    return F.col("text").rlike(r"\S").eqNullSafe(True)


def _update_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in `sf_dir`."""
    return docs.filter(
        (fit_toxicity(spark, sf_dir).score("text") < TOXICITY_THRESHOLD)
        | ~_has_non_blank_text()
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents this leaves blank."""
    dropped_count_col = unique_column_name(docs, "n_lines_dropped")
    deduped_df = LineDedup().apply(docs, count_column=dropped_count_col)
    return _update_char_count(
        deduped_df.filter(_has_non_blank_text() | (F.col(dropped_count_col) == 0)).drop(
            dropped_count_col
        )
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates."""
    return JaccardJoin(width=5, threshold=0.8).keep_first(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping any documents."""
    return _update_char_count(redact_secrets(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into training sequences."""
    return place_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("secret_scan", mask_secrets),
    ("best_fit_packing", pack),
]


def run(
    spark: SparkSession, sf_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on `documents`, writing each output as Parquet under the stage's name."""
    output_root = resolve_output_dir(spark, output_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), f"{output_root}/{name}")
    return docs
