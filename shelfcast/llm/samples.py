"""Deterministic, size-limited sampling of labelled rows for training classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.sources.workspace import materialize

_HASH_RANGE = 1 << 52


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` rows by lowest hash, independent of row order and partitioning."""
    df = materialize(df)
    if (n_rows := df.count()) <= max_rows:
        return df
    row_hash = F.pmod(F.xxhash64(*df.columns), F.lit(_HASH_RANGE))
    # Pre-filter to limit the input to the single task that merges each partition's top-k rows.
    candidates = df.filter(row_hash < (2 * max_rows + 100) / n_rows * _HASH_RANGE)
    return materialize(candidates.orderBy(row_hash).limit(max_rows))


def labelled_examples(
    documents: DataFrame, labels: DataFrame, features: Column, max_examples: int
) -> DataFrame:
    """Return `doc_id`, `features` and `label` for at most `max_examples` documents.

    `labels` has the columns `doc_id` and `label`. Labels other than 0 and 1 are ignored, as are
    documents with conflicting labels.
    """
    consistent_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter(F.col("label") == F.col("highest"))
        .select("doc_id", "label")
    )
    sampled_labels = F.broadcast(bounded_sample(consistent_labels, max_examples))
    examples = documents.select("doc_id", "text").join(sampled_labels, "doc_id")
    # Document ids may not be unique, so sample again in case the join exceeds the row limit.
    return bounded_sample(
        examples.select("doc_id", features.alias("features"), "label"), max_examples
    )
