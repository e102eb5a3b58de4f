"""Tests for Bayesian hyperparameter tuning of the boosted model."""

import datetime as dt
import random
from dataclasses import replace

import pytest
from shelfcast.models.search_space import (
    SEARCH_SPACE,
    propose_hyperparameters,
    tuning_trials,
)
from shelfcast.plans.experiments import bayesian_next_trials, best_run_per_search
from shelfcast.sources.literals import create_small_df
from shelfcast.sources.schemas import RUN_METRICS, TRAINING_RUNS
from tests.comparing import assert_same_rows, to_pandas, run_sql


def _assert_in_search_space(hyperparameters) -> None:
    assert hyperparameters.learning_rate.isin(
        SEARCH_SPACE["learning_rate"].values
    ).all()
    for name in SEARCH_SPACE.keys() - {"learning_rate"}:
        param_range = SEARCH_SPACE[name]
        assert (
            hyperparameters[name].between(param_range.low, param_range.high).all()
        ), name
        assert hyperparameters[name].equals(
            hyperparameters[name].round(param_range.digits)
        ), name


def test_every_tuning_search_gets_four_distinct_proposals(spark, any_data):
    proposals = bayesian_next_trials(spark, any_data)
    query = """
        SELECT search_id, unnest([1, 2, 3, 4]) AS proposal_no
        FROM (SELECT DISTINCT search_id FROM training_runs WHERE search_kind = 'tuning')"""
    assert_same_rows(
        proposals.select("search_id", "proposal_no"), run_sql(any_data, query)
    )
    assert_same_rows(proposals, bayesian_next_trials(spark, any_data))
    _assert_in_search_space(to_pandas(proposals))
    assert not to_pandas(proposals).duplicated(["search_id", *SEARCH_SPACE]).any()


def test_high_max_rounds_is_proposed_at_every_learning_rate(spark):
    no_trials = tuning_trials(
        *(create_small_df(spark, [], schema) for schema in (TRAINING_RUNS, RUN_METRICS))
    )
    proposals = to_pandas(
        propose_hyperparameters(spark.range(1).toDF("search_id"), no_trials, 256)
    )
    max_rounds_by_rate = proposals.groupby("learning_rate").max_rounds.max()
    assert len(max_rounds_by_rate) == 9 and max_rounds_by_rate.min() > 1500
