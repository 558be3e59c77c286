"""Tests for the physical plan properties that determine whether the jobs scale."""

import re

import pytest

from promptmeter.operators import feedback
from promptmeter.operators.agents import agent_names
from promptmeter.operators.routing import parse_entries
from promptmeter.plans.inputs import Inputs
from promptmeter.plans.registry import JOBS
from promptmeter.scaling import joins
from promptmeter.session import session_settings
from promptmeter.sources.routed import read_routed, write_routed
from tests.support.logs import timestamp_at, chat, make_entry, make_agent_name_entry


@pytest.mark.parametrize(
    "name",
    [
        "activity_view",
        "top_queries_per_engine",
        "ui_events_flatten",
        "page_visits",
        "search_outcomes",
        "daily_tokens",
    ],
)
def test_json_is_parsed_once_and_inside_the_jvm(spark, odd_folder, plan, name):
    plan_text = plan(JOBS[name](spark, odd_folder))
    assert plan_text.count("parseJson") == 1
    assert not any(
        node in plan_text for node in ("Python", "CartesianProduct", "NestedLoopJoin")
    )


def test_imputation_global_fallback_avoids_nested_loop_join(spark, odd_folder, plan):
    assert "NestedLoopJoin" not in plan(JOBS["impute_output_tokens"](spark, odd_folder))


def test_scans_use_predicate_pushdown_and_column_pruning(spark, odd_folder, plan):
    plan_text = plan(JOBS["tokens_by_user_model"](spark, odd_folder))
    assert (
        "EqualTo(log_name," in plan_text
        and "StringStartsWith(span_name,generate)" in plan_text
    )
    assert (
        "struct<trace_id:string,span_name:string,json_attributes:string>" in plan_text
    )
    assert (
        "struct<log_name:string,entry_time:timestamp,trace:string,json_payload:string>"
        in plan_text
    )


def test_rare_methods_are_prefiltered_before_json_parsing(spark, odd_folder, plan):
    plan_text = plan(agent_names(Inputs(spark, odd_folder).assistant()))
    assert plan_text.index("Contains(json_payload") < plan_text.index("parseJson")


def test_routed_table_prunes_partitions_by_method(spark, inputs, output, plan):
    write_routed(
        inputs(log_entries=[chat("q"), make_agent_name_entry("A")]).routed(),
        output,
        "first",
    )
    plan_text = plan(agent_names(parse_entries(read_routed(spark, output))))
    (partition_filters,) = [
        line for line in plan_text.splitlines() if line.startswith("PartitionFilters")
    ]
    assert "= createagent" in partition_filters


def test_data_parsed_from_large_files_is_not_broadcast(spark, sample_root, plan):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "500k"}):
        assert "Broadcast" not in plan(
            JOBS["tokens_per_prompt"](spark, str(sample_root / "sf0.1"))
        )


def test_activity_view_is_not_shuffled(spark, odd_folder, plan):
    assert "hashpartitioning" not in plan(JOBS["activity_view"](spark, odd_folder))


def test_top_n_per_group_applies_limit_before_shuffle(spark, odd_folder, plan):
    assert "row_number(), 8, Partial" in plan(
        JOBS["top_queries_per_engine"](spark, odd_folder)
    )


def test_log_read_has_no_exchange_at_any_scale_factor(spark, sample_root, plan):
    for scale_factor in ("sf0.001", "sf0.1"):
        assert "Exchange" not in plan(
            Inputs(spark, str(sample_root / scale_factor)).routed()
        )


def test_token_view_parses_each_source_once_and_uses_one_shuffle_join(
    spark, odd_folder, plan, monkeypatch
):
    captured_plans = []
    original_materialize = joins.materialize
    monkeypatch.setattr(
        joins,
        "materialize",
        lambda df: captured_plans.append(plan(df)) or original_materialize(df),
    )
    with session_settings(
        spark,
        {
            joins.BROADCAST_BYTES_SETTING: "0",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        view_df = JOBS["token_usage_view"](spark, odd_folder)
        assert (
            plan(view_df).count("parseJson") == 2
            and plan(view_df, "simple").count("SortMergeJoin") == 1
        )
    assert len(captured_plans) == 1 and "json" not in captured_plans[0]


def test_only_the_last_thirty_days_are_scanned(spark, deliver, plan):
    input_dir = deliver(
        log_entries=[
            chat("q"),
            chat("q", timestamp_at(days=100)),
            make_entry("GetNotebook", timestamp_at(days=200)),
        ]
    )
    assert "GreaterThanOrEqual(entry_time,2025-05-13" in plan(
        JOBS["daily_sessions_last_30_days"](spark, input_dir)
    )


def test_unrated_answers_are_dropped_before_any_payload_is_sorted(
    spark, odd_folder, plan
):
    plan_text = plan(JOBS["rated_answers"](spark, odd_folder), "simple")
    assert plan_text.rindex("Sort ") < plan_text.index("LeftSemi")


def test_earliest_answers_does_not_shuffle_payloads(inputs, plan, monkeypatch):
    captured_plans = []
    original_measure = feedback.measure
    monkeypatch.setattr(
        feedback,
        "measure",
        lambda df, **kwargs: captured_plans.append(plan(df))
        or original_measure(df, **kwargs),
    )
    feedback.earliest_answers(
        inputs(log_entries=[chat("q", token="t")] * 2).activity(), "trace"
    )
    (exchange,) = [
        node
        for node in captured_plans[0].split("\n\n")
        if re.match(r"\(\d+\) Exchange", node)
    ]
    assert (
        "payload" not in exchange
        and "json_payload, json_payload" not in captured_plans[0]
    )
