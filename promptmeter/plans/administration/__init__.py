"""Reports on how engines, agents and notebooks are created, changed and shared."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from promptmeter.operators import administration, agents, notebooks
from promptmeter.plans.inputs import Inputs


def engine_access_changes(spark: SparkSession, folder: str) -> DataFrame:
    """List role grants and revocations per engine, with the affected member, timestamp and caller."""
    return administration.engine_access_changes(Inputs(spark, folder).activity())


def usage_around_admin_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Count an engine's prompts in the 24 hours before and after each administrative change."""
    return administration.usage_around_changes(Inputs(spark, folder).activity())


def agent_name_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each agent's name history, with the page view count for each name."""
    return agents.agent_name_history(Inputs(spark, folder).activity())


def notebook_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per notebook summarizing its creation, usage, sharing and deletion."""
    return notebooks.notebook_lifecycle(Inputs(spark, folder).notebook())
