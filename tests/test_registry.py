"""Tests for model registry versioning and the fingerprints that identify runs."""

import pytest
from pyspark.sql import functions as F

from shelfcast.models.tracking import ModelRegistry, fingerprint
from shelfcast.plans.experiments import register_best_models
from shelfcast.plans.inputs import read_panel
from shelfcast.sources.stored import StoredTable
from tests.comparing import assert_same_rows


def test_versions_increment_per_model_and_are_reused_for_same_run(spark, output):
    registry = ModelRegistry(spark, output)
    models = [("a", 10), ("b", 10), ("a", None), ("a", None), ("a", 10)]
    versions = [
        registry.register(name, f"path {index}", "", run_id)
        for index, (name, run_id) in enumerate(models)
    ]
    assert versions == [1, 1, 2, 3, 1]
    assert [registry.path_of("a", 1), registry.path_of("a")] == ["path 0", "path 3"]


def test_fingerprint_depends_on_values_not_row_order(spark, awkward_data):
    panel_df = read_panel(spark, awkward_data)
    modified_df = panel_df.replace(7, 8, subset=["demand"])
    assert (
        fingerprint(panel_df)
        == fingerprint(panel_df.repartition(5))
        != fingerprint(modified_df)
    )


def test_registration_is_idempotent_after_write_failure(
    spark, awkward_data, output, monkeypatch
):
    def failing_append(table, rows):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(StoredTable, "append", failing_append)
        register_best_models(spark, awkward_data, output_dir=output)
    resumed_df = register_best_models(spark, awkward_data, output_dir=output)
    assert resumed_df.filter("is_new").count() > 0
    assert_same_rows(resumed_df, register_best_models(spark, awkward_data))
    rerun_df = register_best_models(spark, awkward_data, output_dir=output)
    assert_same_rows(rerun_df, resumed_df.withColumn("is_new", F.lit(False)))
    stored_df = (
        ModelRegistry(spark, output).table.read().filter(F.isnotnull("registered_at"))
    )
    assert_same_rows(stored_df.drop("registered_at"), resumed_df.drop("is_new"))
