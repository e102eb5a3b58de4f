"""URL classification using host and path rules, with gradient-boosted trees as a fallback.

All functions read a string column `url`. A null URL, or one without `://`, has an empty host and
path and matches no rule, but is still scored by the model. Duplicate rows each get a verdict. Added
columns overwrite any of the same name, and other columns pass through. URLs are never truncated,
and empty input produces empty output.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.defaults import SEED
from shelfcast.llm.arrays import bind
from shelfcast.llm.joins import broadcast_if_small, lookup_join, unique_column_name
from shelfcast.llm.samples import bounded_sample
from shelfcast.sources.workspace import materialize

ALLOW, BLOCK = "allow", "block"

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_N_FOLDS = 5


class Rule(NamedTuple):
    """Matches URLs on `host` or any of its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"


def _url_or_empty() -> Column:
    return F.coalesce("url", F.lit(""))


def host() -> Column:
    """Extract the ASCII-lowercased host: the text after the first `://` up to `/`, `?` or `#`."""
    return F.translate(
        F.regexp_extract(_url_or_empty(), _HOST_AND_PATH, 1),
        _CAPITALS,
        _CAPITALS.lower(),
    )


def path() -> Column:
    """Extract the path: the text after the host up to `?` or `#`."""
    return F.regexp_extract(_url_or_empty(), _HOST_AND_PATH, 2)


def apply_rules(pages: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Add `host`, `path`, and the longest matching `rule` with its `verdict` (null if no match).

    Ties go to the rule with the longer host, and then to the blocking rule.
    """
    pages = pages.withColumns({"host": host(), "path": path()})
    dotted_host = F.concat(F.lit("."), "host")
    name = verdict = F.when(F.lit(False), F.lit(""))
    for rule in sorted(
        rules,
        key=lambda r: (len(r.host + r.path), len(r.host), r.verdict == BLOCK),
        reverse=True,
    ):
        matches = dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(
            rule.path
        )
        name = name.when(matches, rule.host + rule.path)
        verdict = verdict.when(matches, rule.verdict)
    return pages.withColumns({"rule": name, "verdict": verdict})


def _count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def _entropy(text: Column) -> Column:
    """Compute the Shannon entropy in bits per character."""

    def compute_entropy(value: Column) -> Column:
        probabilities = F.transform(
            F.array_distinct(F.regexp_extract_all(value, F.lit("(?s)."), 0)),
            lambda character: 1
            - F.length(F.replace(value, character)) / F.length(value),
        )
        return F.aggregate(
            probabilities, F.lit(0.0), lambda acc, p: acc - p * F.log2(p)
        )

    return bind(text, compute_entropy)


def lexical_features() -> dict[str, Column]:
    """Return the features derived from the URL string alone."""
    query = F.regexp_extract(_url_or_empty(), r"^[^?#]*\?([^#]*)", 1)
    features = {
        "host_depth": _count_matches(host(), r"[^.]+"),
        "path_depth": _count_matches(path(), r"[^/]+"),
        "host_hyphens": _count_matches(host(), "-"),
        "n_parameters": _count_matches(query, r"[^&;]+"),
        "n_escapes": _count_matches(_url_or_empty(), r"%\p{XDigit}{2}"),
    }
    for name, part in {
        "url": _url_or_empty(),
        "host": host(),
        "path": path(),
        "query": query,
    }.items():
        features[f"{name}_length"] = F.length(part)
        digit_ratio = F.try_divide(_count_matches(part, "[0-9]"), F.length(part))
        features[f"{name}_digit_ratio"] = F.zeroifnull(digit_ratio)
        features[f"{name}_entropy"] = _entropy(part)
    return features


def _suffix_hashes() -> list[Column]:
    """Return hashes of the top-level domain, the domain and the file extension."""
    suffixes = (
        F.substring_index(host(), ".", -1),
        F.substring_index(host(), ".", -2),
        F.regexp_extract(path(), r"\.[^./]*+$", 0),
    )
    return [F.xxhash64(F.lit(kind), suffix) for kind, suffix in enumerate(suffixes)]


def _fold_id() -> Column:
    return F.pmod(F.xxhash64(_url_or_empty()), F.lit(_N_FOLDS))


def _suffix_statistics(urls: DataFrame) -> DataFrame:
    """Compute each suffix's URL count and out-of-fold block rates (target encoding).

    Excluding a URL's own fold prevents label leakage, so the model doesn't overfit rare suffixes.
    """

    def block_rate(fold: int) -> Column:
        label = F.when(F.col("fold") != fold, F.col("label"))
        return (F.zeroifnull(F.sum(label)) + 1) / (F.count(label) + 2)

    return (
        urls.select(
            F.explode(F.array(*_suffix_hashes())).alias("key"),
            _fold_id().alias("fold"),
            "label",
        )
        .groupBy("key")
        .agg(
            F.count("*").alias("n_urls"),
            F.array(*map(block_rate, range(_N_FOLDS))).alias("block_rates"),
        )
    )


def _with_features(
    pages: DataFrame, statistics: DataFrame, output_col: str
) -> DataFrame:
    features, temp_cols = list(lexical_features().values()), []
    for suffix in _suffix_hashes():
        pages, suffix_stats = lookup_join(pages, statistics, suffix)
        rate = F.coalesce(suffix_stats["block_rates"][_fold_id()], F.lit(0.5))
        features += [F.zeroifnull(suffix_stats["n_urls"]), rate]
        temp_cols.append(suffix_stats)
    vector = array_to_vector(F.array(*(feature.cast("double") for feature in features)))
    return pages.withColumn(output_col, vector).drop(*temp_cols)


@dataclass(frozen=True)
class UrlClassifier:
    """Gradient-boosted trees over lexical features and suffix statistics."""

    statistics: DataFrame
    trees: GBTClassificationModel | None

    @classmethod
    def fit(
        cls,
        urls: DataFrame,
        n_trees: int = 20,
        max_depth: int = 4,
        max_examples: int = 100_000,
    ) -> Self:
        """Train on `url` and `label`: 1 to block, 0 to allow, null if unknown.

        Suffix statistics use all rows; the trees train on at most `max_examples` labelled rows.
        With no labelled rows, no model is trained and every URL scores 0.
        """
        urls = urls.select("url", "label")
        statistics = broadcast_if_small(_suffix_statistics(urls), row_bytes=160)
        sample = bounded_sample(urls.filter(F.isnotnull("label")), max_examples)
        # Split points are sampled per partition, so put the bounded sample in one sorted
        # partition to make training deterministic.
        examples = _with_features(sample, statistics, "features").repartition(1)
        examples = materialize(examples.sortWithinPartitions("url", "label"))
        if examples.isEmpty():
            return cls(statistics, None)
        estimator = GBTClassifier(
            maxIter=n_trees, maxDepth=max_depth, stepSize=0.3, seed=SEED
        )
        return cls(statistics, estimator.fit(examples))

    def score(self, pages: DataFrame) -> DataFrame:
        """Add `block_score`, the estimated probability that the URL should be blocked."""
        if self.trees is None:
            return pages.withColumn("block_score", F.lit(0.0))
        features_col = unique_column_name(pages, "features")
        prob_col = unique_column_name(pages, "chances")
        model = (
            self.trees.copy().setFeaturesCol(features_col).setProbabilityCol(prob_col)
        )
        model.setRawPredictionCol("").setPredictionCol("")
        scored = model.transform(_with_features(pages, self.statistics, features_col))
        return scored.withColumn("block_score", vector_to_array(prob_col)[1]).drop(
            features_col, prob_col
        )


def classify_urls(pages: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Add the columns of `apply_rules` and `block_score`, with a `verdict` for every URL.

    Rule verdicts serve as training labels for the model, which classifies the unmatched URLs.
    """
    labelled = apply_rules(pages, rules)
    label = (F.col("verdict") == BLOCK).cast("int")
    scored = UrlClassifier.fit(labelled.select("url", label.alias("label"))).score(
        labelled
    )
    predicted_verdict = F.when(F.col("block_score") >= 0.5, BLOCK).otherwise(ALLOW)
    return scored.withColumn("verdict", F.coalesce("verdict", predicted_verdict))
