"""Graph analysis of UI events: page transitions and identity stitching."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    lit,
    when,
)

from promptmeter.functions.text import null_if_empty
from promptmeter.functions.times import to_micros, micros_between
from promptmeter.scaling.graphs import connected_components, page_rank
from promptmeter.scaling.joins import lookup_join
from promptmeter.scaling.ordered import with_window_columns
from promptmeter.sources.scratch import materialize


def page_transitions(
    page_views: DataFrame, max_gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Count `views` by `page` and the page that the same user viewed immediately before, `came_from`.

    `came_from` is null for first views, views after a gap longer than `max_gap`, and reloads.
    """
    page = coalesce(
        concat(lit("agent/"), "agent_id"), concat(lit("page/"), "page_type")
    )
    valid_views = page_views.dropna(
        subset=["userIamPrincipal", "timestamp", "page_type"]
    )
    lagged = with_window_columns(
        valid_views.select(
            "userIamPrincipal", "timestamp", page.alias("page")
        ).distinct(),
        ["userIamPrincipal"],
        ["timestamp", "page"],
        previous={"last_page": "page", "last_time": "timestamp"},
    )
    navigated = (micros_between("last_time", "timestamp") <= to_micros(max_gap)) & (
        col("last_page") != col("page")
    )
    return lagged.groupBy(
        when(navigated, col("last_page")).alias("came_from"), "page"
    ).agg(count("*").alias("views"))


def page_importance(page_views: DataFrame) -> DataFrame:
    """Compute the inbound transition count and transition-weighted PageRank of each page and agent."""
    counts = materialize(page_transitions(page_views))
    pages = counts.groupBy(col("page").alias("node")).agg(
        expr("sum(if(came_from IS NULL, 0, views)) AS moves_in")
    )
    edges = counts.dropna(subset="came_from").selectExpr(
        "came_from AS node", "page AS target", "views AS weight"
    )
    scores = page_rank(pages.select("node"), edges)
    return pages.join(scores, "node").withColumnRenamed("node", "page")


def stitch_identities(ui_events: DataFrame) -> DataFrame:
    """Return each principal and browser ID with the smallest principal and member counts of its connected component."""
    edges = materialize(
        ui_events.select(
            concat(lit("principal:"), null_if_empty("userIamPrincipal")).alias("node"),
            concat(lit("device:"), null_if_empty("user_pseudo_id")).alias("target"),
        ).distinct()
    )
    nodes = (
        edges.select(explode(array("node", "target")).alias("node")).dropna().distinct()
    )
    members = materialize(
        nodes.join(connected_components(edges.dropna()), "node", "left").selectExpr(
            "substring_index(node, ':', 1) AS kind",
            "substr(node, instr(node, ':') + 1) AS identifier",
            "coalesce(component, node) AS component",
        )
    )
    is_principal = col("kind") == "principal"
    component_stats = members.groupBy("component").agg(
        F.min(when(is_principal, col("identifier"))).alias("group_principal"),
        count_if(is_principal).alias("principals"),
        count_if(~is_principal).alias("devices"),
    )
    return lookup_join(members, component_stats, ["component"]).drop("component")
