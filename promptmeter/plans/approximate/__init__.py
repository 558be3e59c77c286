"""Approximate reports that use fixed-size sketches at the cost of a small, bounded error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from promptmeter.operators import sketches
from promptmeter.plans.inputs import Inputs
from promptmeter.sources.scratch import scratch_path
from promptmeter.streaming.aggregates import LiveApproxKpis


def approx_kpis_by_period(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Update daily sketches from new input files and roll them up into daily, weekly, monthly and all-time KPIs."""
    daily_kpis = LiveApproxKpis(spark, output or scratch_path(spark, "daily-sketches"))
    daily_kpis.start(Inputs(spark, folder, live=True).assistant()).awaitTermination()
    return sketches.kpis_by_period(daily_kpis.sketches())


def approx_token_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of input and output token counts per model."""
    return sketches.token_quantiles(Inputs(spark, folder).calls())


def approx_frequent_queries(spark: SparkSession, folder: str) -> DataFrame:
    """Return all prompts and searches that make up at least 0.2% of the total, with estimated counts."""
    return sketches.frequent_queries(Inputs(spark, folder).assistant())


def approx_engine_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of users shared by each pair of major engines."""
    return sketches.engine_overlap(Inputs(spark, folder).assistant())
