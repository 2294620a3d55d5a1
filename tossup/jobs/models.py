"""Jobs that process the archives of the two forecast models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tossup.plans import models
from tossup.sources.archive import read_codes, read_table, read_tables
from tossup.sources.scratch import output_folder
from tossup.sources.sinks import publish
from tossup.spec import DEFAULT_SPEC, ContestSpec


def two_sided_model(
    spark: SparkSession, data_dir: str, *, spec: ContestSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return model A's latest run per contest and branch, with one row per side."""
    return models.two_sided_model(read_table(spark, data_dir, "model_a_runs"), spec)


def one_sided_model(
    spark: SparkSession, data_dir: str, *, spec: ContestSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return model B's forecasts with the complementary side and full contest names added."""
    runs = read_table(spark, data_dir, "model_b_runs")
    codes = read_codes(spark, data_dir, spec)
    return models.one_sided_model(runs, codes, spec)


def model_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    spec: ContestSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Write all runs of both models to a single long-format table."""
    tables = read_tables(spark, data_dir, "model_a_runs", "model_b_runs")
    history = models.model_history(*tables, read_codes(spark, data_dir, spec), spec)
    return publish(history, output_folder(spark, output_dir, "model_history"))


def model_revisions(
    spark: SparkSession, data_dir: str, *, spec: ContestSpec = DEFAULT_SPEC
) -> DataFrame:
    """Find forecasts that a model revised for the same contest and day, and report the spread."""
    tables = read_tables(spark, data_dir, "model_a_runs", "model_b_runs")
    return models.model_revisions(*tables, read_codes(spark, data_dir, spec), spec)
