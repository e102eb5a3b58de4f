"""Automatic model selection: cross-validate candidates and their voting ensemble by NRMSE."""

import datetime as dt
import logging
import math
import time
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce
from itertools import accumulate
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions import metrics
from shelfcast.models.candidates import CANDIDATES, TrainingData
from shelfcast.models.forecaster import Forecaster
from shelfcast.operators import ensembles
from shelfcast.operators.splits import is_after
from shelfcast.session import run_with_timeout, run_concurrently
from shelfcast.sources.literals import create_small_df
from shelfcast.sources.schemas import BOOLEAN, DATE, DOUBLE, INT, LONG, TEXT, schema_of
from shelfcast.sources.stored import StoredTable

ENSEMBLE = "voting_ensemble"

_LEADERBOARD_SCHEMA = schema_of(
    family=TEXT,
    fold=INT,
    candidate=TEXT,
    cutoff=DATE,
    n_rows=LONG,
    demand_range=LONG,
    nrmse=DOUBLE,
    mean_nrmse=DOUBLE,
    is_best=BOOLEAN,
    leads_family=BOOLEAN,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FoldScore:
    """A candidate's score on one fold. The defaults represent an empty fold."""

    fold: int
    cutoff: dt.date
    n_rows: int = 0
    demand_range: int | None = None
    nrmse: float | None = None


@dataclass(frozen=True)
class LeaderboardEntry:
    """A candidate's cross-validation scores and the `weights` needed to refit it."""

    candidate: str
    family: str
    weights: Mapping[str, float]
    folds: Sequence[FoldScore]

    @property
    def mean_nrmse(self) -> float | None:
        scores = [fold.nrmse for fold in self.folds if fold.nrmse is not None]
        return fmean(scores) if scores else None

    @property
    def rank(self) -> tuple[float, str, str]:
        """Sort key: lowest mean NRMSE first, with ties broken by family and candidate name."""
        score = math.inf if self.mean_nrmse is None else self.mean_nrmse
        return score, self.family, self.candidate


def get_best_entry(entries: Sequence[LeaderboardEntry]) -> LeaderboardEntry:
    return min(entries, key=lambda entry: entry.rank)


def build_leaderboard(
    spark: SparkSession, entries: Sequence[LeaderboardEntry]
) -> DataFrame:
    """Return one row per candidate and fold, flagging the best overall and in each family."""
    rows = []
    for entry in entries:
        family_entries = [other for other in entries if other.family == entry.family]
        summary = {
            "family": entry.family,
            "candidate": entry.candidate,
            "mean_nrmse": entry.mean_nrmse,
            "is_best": entry is get_best_entry(entries),
            "leads_family": entry is get_best_entry(family_entries),
        }
        rows += [summary | asdict(fold) for fold in entry.folds]
    return create_small_df(spark, rows, _LEADERBOARD_SCHEMA)


class ModelSearch:
    """Cross-validates candidates on a panel with one row per `id` and `date`.

    A candidate's forecasts for all folds are committed to `folder` together, so a restarted
    search reuses them instead of refitting that candidate.
    """

    def __init__(
        self,
        panel: DataFrame,
        cutoffs: Mapping[int, dt.date],
        horizon: int,
        folder: str,
    ):
        self.spark = panel.sparkSession
        self.panel = panel
        self.folds = {
            fold: TrainingData(panel, day, horizon) for fold, day in cutoffs.items()
        }
        self.forecasts = StoredTable(self.spark, folder, ["model_name"])

    def run(
        self, candidates: Sequence[str], time_limit: dt.timedelta, patience: int
    ) -> list[LeaderboardEntry]:
        """Evaluate the candidates in order, and then their ensemble.

        Once every family has a score, the search stops early after `patience` consecutive
        candidates without improvement, or at `time_limit`, which also cancels the running one.
        """
        deadline = time.monotonic() + time_limit.total_seconds()
        families = {CANDIDATES[name].family for name in candidates}
        finished = self.forecasts.partitions()
        entries = []
        for name in candidates:
            if name in finished:
                log.info("candidate %s is already finished", name)
            elif {entry.family for entry in entries} != families:
                self._cross_validate(name)
            else:
                n_since_best = len(entries) - 1 - entries.index(get_best_entry(entries))
                fit = partial(self._cross_validate, name)
                seconds_left = deadline - time.monotonic()
                if n_since_best >= patience or not run_with_timeout(
                    self.spark, fit, seconds_left
                ):
                    break
            entries.append(self._entry(name, CANDIDATES[name].family, {name: 1.0}))
        return [*entries, self._vote([entry.candidate for entry in entries])]

    def _cross_validate(self, name: str) -> None:
        """Fit a candidate on all folds concurrently and store its forecasts."""

        def forecast_fold(fold: int) -> DataFrame:
            data = self.folds[fold]
            holdout = self.panel.filter(
                is_after(data.origin, data.horizon) & F.isnotnull("demand")
            )
            predictions = Forecaster.fit(data, {name: 1.0}).predict(holdout)
            return predictions.withColumn("fold", F.lit(fold))

        forecasts = run_concurrently(
            self.spark, forecast_fold, self.folds, at_once=len(self.folds)
        )
        self._store(name, reduce(DataFrame.unionByName, forecasts))

    def _vote(self, names: Sequence[str]) -> LeaderboardEntry:
        """Build and score the voting ensemble of the candidates in `names`.

        Each fold's weights are fitted on earlier folds only, to avoid leaking its validation
        period. The first fold uses equal weights, and the final weights use all folds.
        """
        forecasts = self.forecasts.read(names)

        def compute_errors(fold: int) -> ensembles.ErrorProducts:
            return ensembles.compute_error_products(
                forecasts.filter(F.col("fold") == fold), names
            )

        equal_weights = dict.fromkeys(names, 1 / len(names))
        fold_errors = run_concurrently(
            self.spark, compute_errors, self.folds, at_once=len(self.folds)
        )
        fitted_weights = [
            ensembles.get_best_weights(ensembles.select_members(products))
            or equal_weights
            for products in accumulate(fold_errors)
        ]
        rows = (
            {"fold": fold, "model_name": name, "weight": weight}
            for fold, weights in zip(self.folds, [equal_weights, *fitted_weights])
            for name, weight in weights.items()
        )
        weights_df = create_small_df(
            self.spark, rows, schema_of(fold=INT, model_name=TEXT, weight=DOUBLE)
        )
        self._store(
            ENSEMBLE,
            ensembles.blend_forecasts(
                forecasts, weights_df, ["fold", "id", "date", "demand"]
            ),
        )
        return self._entry(ENSEMBLE, "ensemble", fitted_weights[-1])

    def _store(self, name: str, forecasts: DataFrame) -> None:
        df = forecasts.select("fold", "id", "date", "demand", "predicted")
        self.forecasts.overwrite_partitions(
            df.withColumn("model_name", F.lit(name)), [name]
        )

    def _entry(
        self, name: str, family: str, weights: Mapping[str, float]
    ) -> LeaderboardEntry:
        """Score a candidate's stored forecasts."""
        by_fold = self.forecasts.read([name]).groupBy("fold")
        scores = by_fold.agg(
            F.count("*"), metrics.demand_range(), metrics.nrmse()
        ).collect()
        fold_metrics = {fold: values for fold, *values in scores}
        folds = [
            FoldScore(n, data.origin, *fold_metrics.get(n, ()))
            for n, data in self.folds.items()
        ]
        entry = LeaderboardEntry(name, family, weights, folds)
        log.info("candidate %s has the mean NRMSE %s", name, entry.mean_nrmse)
        return entry
