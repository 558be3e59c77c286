"""Analyze administrative changes to engines: access grants, revocations and the impact on usage."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode_outer, expr, lit, when

from promptmeter.catalog import CHAT_METHODS
from promptmeter.functions import fields
from promptmeter.functions.documents import JsonDocument, evaluate_once
from promptmeter.functions.times import to_micros
from promptmeter.operators.routing import filter_methods
from promptmeter.scaling.joins import lookup_join
from promptmeter.scaling.ordered import with_window_columns
from promptmeter.sources.scratch import materialize, measure

CHANGE_METHODS = (
    "UpdateEngine",
    "SetIamPolicy",
    "CreateAgent",
    "UpdateAgent",
    "UpdateDataConnector",
)

_BINDING = JsonDocument("binding", "$")


def engine_access_changes(entries: DataFrame) -> DataFrame:
    """Return role grants and revocations per member by diffing each IAM policy against the engine's previous one.

    Each call contains the full new policy, and calls with the same timestamp are merged. Every (role, member) pair
    counts +1 for its own policy version and -1 for the next, so unchanged pairs cancel out without collecting a whole
    policy into a single value.
    """
    policy_key = ["engine_id", "changed_at"]
    calls = filter_methods(entries, ["SetIamPolicy"]).select(
        fields.engine().alias("engine_id"),
        col("entry_time").alias("changed_at"),
        fields.principal().alias("changed_by"),
        explode_outer(fields.PAYLOAD.elements("request.policy.bindings")).alias(
            "binding"
        ),
    )
    member = explode_outer(_BINDING.texts("members")).alias("member")
    bindings = materialize(
        calls.dropna(subset=policy_key).select(
            *policy_key, "changed_by", _BINDING.text("role").alias("role"), member
        )
    )

    policies = bindings.groupBy(*policy_key).agg(
        F.min("changed_by").alias("changed_by"), lit(1).alias("policies")
    )
    versions = measure(
        with_window_columns(
            policies, ["engine_id"], ["changed_at"], running={"number": "policies"}
        )
    )
    role_members = bindings.drop("changed_by").dropna().distinct()
    diffs = (
        lookup_join(
            role_members, versions.table, policy_key, "inner", versions.size_bytes
        )
        .selectExpr(
            "engine_id",
            "role",
            "member",
            "stack(2, number, 1, number + 1, -1) AS (number, sign)",
        )
        .groupBy("engine_id", "number", "role", "member")
        .agg(F.sum("sign").alias("sign"))
        .filter("sign != 0")
    )
    changes = lookup_join(
        diffs, versions.table, ["engine_id", "number"], "inner", versions.size_bytes
    )
    return changes.selectExpr(
        *policy_key,
        "role",
        "member",
        "if(sign > 0, 'granted', 'revoked') AS change",
        "changed_by",
    )


def usage_around_changes(
    entries: DataFrame, window: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Count the engine's prompts in the `window` before each administrative change and the `window` starting at it.

    The engine's cumulative prompt count is looked up at three timestamps per change. This avoids a range join, which
    would pair every change to a busy engine with all of that day's prompts.
    """
    is_change = col("method_name").isin(list(CHANGE_METHODS))
    events = (
        filter_methods(entries, [*CHAT_METHODS, *CHANGE_METHODS])
        .select(
            evaluate_once(fields.engine()).alias("engine_id"),
            col("entry_time").alias("changed_at"),
            when(is_change, col("method_name")).alias("method"),
        )
        .dropna(subset=["engine_id", "changed_at"])
        .groupBy("engine_id", "changed_at", "method")
        .agg(count_if(col("method").isNull()).alias("prompts"))
    )
    exploded = events.withColumn(
        "side", expr("explode(if(method IS NULL, array(0), array(-1, 0, 1)))")
    )
    timeline = exploded.withColumn(
        "instant", expr(f"unix_micros(changed_at) + side * {to_micros(window)}L")
    )
    # Window boundary rows have zero prompts, so they sort first at their timestamp and count only earlier prompts.
    cumulative = with_window_columns(
        timeline, ["engine_id"], ["instant", "prompts"], running={"earlier": "prompts"}
    )
    at_start, at_change, at_end = (
        expr(f"max(earlier) FILTER (WHERE side = {side})") for side in (-1, 0, 1)
    )
    return (
        cumulative.dropna(subset="method")
        .groupBy("engine_id", "changed_at", "method")
        .agg(
            (at_change - at_start).alias("prompts_before"),
            (at_end - at_change).alias("prompts_after"),
        )
    )
