"""Hyperparameter search space and trial proposals for the gradient-boosted model."""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.defaults import SEED
from shelfcast.models.boosting import BoostingSettings
from shelfcast.operators import runs
from shelfcast.operators.ordering import OrderedGroups, top_n_per_group


@dataclass(frozen=True)
class Uniform:
    """A uniform distribution, rounded to `digits` decimals: -1 for tens, 0 for integers."""

    low: float
    high: float
    digits: int

    def value_at(self, quantile: Column) -> Column:
        value = F.round(self.low + quantile * (self.high - self.low), self.digits)
        return value if self.digits > 0 else value.cast("int")

    def position_of(self, value: Column) -> Column:
        return (value.cast("double") - self.low) / (self.high - self.low)


@dataclass(frozen=True)
class Choice:
    """A discrete uniform distribution over `values`, which must be in ascending order."""

    values: Sequence[float]

    def value_at(self, quantile: Column) -> Column:
        return F.lit(list(self.values))[F.floor(quantile * len(self.values))]

    def position_of(self, value: Column) -> Column:
        n_below = sum((value > choice).cast("int") for choice in self.values)
        return (n_below + 0.5) / len(self.values)


# The range of each hyperparameter.
SEARCH_SPACE = {
    "num_leaves": Uniform(8, 128, digits=0),
    "min_data_in_leaf": Uniform(20, 500, digits=-1),
    "learning_rate": Choice((0.0001, 0.001, 0.005, 0.01, 0.015, 0.02, 0.03, 0.05, 0.1)),
    "feature_fraction": Uniform(0.2, 1, digits=2),
    "bagging_fraction": Uniform(0.1, 1, digits=2),
    "bagging_freq": Uniform(1, 20, digits=0),
    "max_rounds": Uniform(50, 2000, digits=-1),
}

# Exclude `bagging_freq` from the density model: MLlib resamples for every tree at any frequency.
_MODELLED = [name for name in SEARCH_SPACE if name != "bagging_freq"]

# The fraction of a search's trials treated as good, and the number of random candidates to score.
_GOOD_TRIAL_FRACTION = 0.25
_N_CANDIDATES = 256

# Kernel density estimation: the number of evenly spaced knots per parameter, and the bandwidth.
_N_KNOTS = 9
_BANDWIDTH = 0.15


def sample_hyperparameters(keys: Sequence[str], seed: int = SEED) -> dict[str, Column]:
    """Sample each hyperparameter deterministically by hashing the `keys` columns.

    Unlike `rand`, a hash gives the same value across runs, partitionings and task retries.
    """
    bits = 53

    def sample_quantile(parameter: str) -> Column:
        digest = F.xxhash64(*keys, F.lit(parameter), F.lit(seed))
        return F.shiftrightunsigned(digest, 64 - bits) / 2.0**bits

    return {
        name: dist.value_at(sample_quantile(name))
        for name, dist in SEARCH_SPACE.items()
    }


def parse_logged_hyperparameters() -> dict[str, Column]:
    """Parse a tuning run's hyperparameters from its `arguments`; null for any other run."""
    is_tuning = F.col("search_kind") == runs.TUNING
    return {
        name: F.when(is_tuning, runs.argument_value(F.col("arguments"), name, default))
        for name, default in asdict(BoostingSettings()).items()
    }


def tuning_trials(training_runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return each tuning run with its hyperparameters, and `nrmse` if it finished with a score."""
    tuning_runs = training_runs.filter(F.col("search_kind") == runs.TUNING)
    scores = runs.scored_runs(tuning_runs, metrics).select("run_id", "nrmse")
    return (
        tuning_runs.withColumns(parse_logged_hyperparameters())
        .select("search_id", "run_id", "model_path", *SEARCH_SPACE)
        .join(scores, "run_id", "left")
    )


def _normalized_params() -> list[Column]:
    """Normalize each modelled hyperparameter from its search range to [0, 1]."""
    return [SEARCH_SPACE[name].position_of(F.col(name)) for name in _MODELLED]


def _log_density_ratio_by_knot(trials: DataFrame) -> DataFrame:
    """Compute the log density ratio of good trials to the rest at each knot, per search."""
    scored = trials.filter(F.isnotnull("nrmse")).select(
        "search_id",
        "nrmse",
        "run_id",
        F.array(*_normalized_params()).alias("positions"),
    )
    ordered_trials = OrderedGroups.of(scored, ["search_id"], ["nrmse", "run_id"])
    ranked = ordered_trials.running_sum("rank", F.lit(1), total="n_scored").rows
    knot = F.col("knot")
    position = F.col("positions")[F.floor(knot / _N_KNOTS)]
    distance = (position - (knot % _N_KNOTS + 0.5) / _N_KNOTS) / _BANDWIDTH
    kernel = F.exp(-distance * distance / 2) / (_BANDWIDTH * math.sqrt(2 * math.pi))

    def density(condition: Column) -> Column:
        # A uniform prior with the weight of one trial gives unexplored regions nonzero density.
        kernel_values = F.when(condition, F.col("height"))
        return (F.zeroifnull(F.sum(kernel_values)) + 1) / (F.count(kernel_values) + 1)

    is_good = F.col("rank") <= F.ceil(F.col("n_scored") * _GOOD_TRIAL_FRACTION)
    return (
        ranked.withColumn(
            "knot", F.explode(F.lit(list(range(len(_MODELLED) * _N_KNOTS))))
        )
        .withColumn("height", kernel)
        .groupBy("search_id", "knot")
        .agg(F.ln(density(is_good) / density(~is_good)).alias("promise"))
        .groupBy("search_id")
        .agg(
            F.sort_array(F.collect_list(F.struct(knot, "promise")))["promise"].alias(
                "by_knot"
            )
        )
    )


def propose_hyperparameters(
    searches: DataFrame,
    trials: DataFrame,
    n_proposals: int,
    penalty: Column | float = 0.0,
    n_candidates: int = _N_CANDIDATES,
    seed: int = SEED,
) -> DataFrame:
    """Propose the top untried hyperparameter sets for each search, ranked by `proposal_no`.

    Uses the Parzen estimator (TPE) of Bergstra et al. (2011): expected improvement increases with
    `promise`, the log density ratio of good trials to the rest. The densities are sums, so a search
    of any size is aggregated to a few dozen values before candidates are scored. A search with no
    scored trials gets random proposals. Candidates are ranked by `promise` minus `penalty`.
    """
    search_stats = trials.groupBy("search_id").agg(
        F.count("*").alias("n_tried"),
        F.count("nrmse").alias("n_scored"),
        F.min("nrmse").alias("best_nrmse"),
    )
    tried_params = trials.select("search_id", *SEARCH_SPACE).distinct()
    knots = (
        F.least(F.floor(position * _N_KNOTS), F.lit(_N_KNOTS - 1))
        + param_index * _N_KNOTS
        for param_index, position in enumerate(_normalized_params())
    )
    candidates = (
        searches.join(search_stats, "search_id", "left")
        .fillna({"n_tried": 0, "n_scored": 0})
        .join(_log_density_ratio_by_knot(trials), "search_id", "left")
        .withColumn(
            "candidate_no", F.explode(F.sequence(F.lit(1), F.lit(n_candidates)))
        )
        .withColumns(
            sample_hyperparameters(["search_id", "n_tried", "candidate_no"], seed)
        )
        .withColumn(
            "promise", F.zeroifnull(F.round(sum(F.col("by_knot")[k] for k in knots), 9))
        )
        .select("search_id", *SEARCH_SPACE, "promise", "n_scored", "best_nrmse")
        .distinct()
        .join(tried_params, tried_params.columns, "left_anti")
    )
    order = [F.desc(F.col("promise") - penalty), F.xxhash64(*SEARCH_SPACE)]
    proposals = top_n_per_group(
        candidates, ["search_id"], order, n_proposals, rank="proposal_no"
    )
    return proposals.select("search_id", "proposal_no", *candidates.columns[1:])
