"""Graph jobs with unbounded traversal depth: call trees, identity resolution, navigation and sharing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from promptmeter.operators import navigation, notebooks, span_trees
from promptmeter.operators.ui_events import page_views, user_events
from promptmeter.plans.inputs import Inputs


def span_tree_depths(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each span's root and depth, flagging missing parents and cycles."""
    return span_trees.span_tree_depths(Inputs(spark, folder).spans())


def agent_span_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each agent invocation's token usage, both direct and through all its tools and sub-agents."""
    return span_trees.agent_span_tokens(Inputs(spark, folder).spans())


def stitch_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Group co-occurring principals and browser IDs so that anonymous UI events can be attributed."""
    return navigation.stitch_identities(user_events(Inputs(spark, folder).activity()))


def page_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Rank pages and agents by importance in the user navigation graph."""
    return navigation.page_importance(page_views(Inputs(spark, folder).activity()))


def notebook_share_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each notebook's transitive sharing reach from its creator."""
    return notebooks.notebook_share_reach(Inputs(spark, folder).notebook())
