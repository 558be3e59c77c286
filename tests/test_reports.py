"""Boundary-case tests for the reports, with hand-computed expected results."""

import json
from datetime import date

from promptmeter.plans import (
    administration,
    audience,
    engagement,
    graphs,
    quality,
    tokens,
)
from tests.support.compare import rows, sorted_rows
from tests.support.logs import (
    timestamp_at,
    make_model_call,
    chat,
    make_entry,
    make_agent_name_entry,
    make_page_view,
    raw_entry,
    make_ui_event,
    make_vote,
)


def make_iam_policy_entry(entry_time, *members, user="admin"):
    request = {
        "name": "p/engines/e1",
        "policy": {"bindings": [{"role": "editor", "members": members}]},
    }
    return make_entry("SetIamPolicy", entry_time, user, request=request)


def test_peak_rate_window_excludes_start_and_spans_midnight(spark, deliver):
    spans = [
        make_model_call(count, 0, timestamp_at(seconds=second))
        for second, count in ((-50, 100), (0, 10), (10, 1), (10, 2))
    ]
    assert sorted_rows(
        tokens.peak_token_rate(spark, deliver(trace_spans=spans * 2))
    ) == [
        ("m1", date(2025, 3, 2), 100, timestamp_at(seconds=-50), 1),
        ("m1", date(2025, 3, 3), 110, timestamp_at(), 3),
    ]


def test_spike_requires_three_days_of_history_and_usage_over_3x_lower_median(
    spark, deliver
):
    tokens_by_day = {0: 10, 1: 40, 2: 900, 3: 20, 4: 61, 5: 120, 19: 9_000}
    spans = [
        make_model_call(count, 0, timestamp_at(days=day))
        for day, count in tokens_by_day.items()
    ]
    spikes_df = tokens.token_spike_days(
        spark, deliver(log_entries=[chat("q", trace="t1")], trace_spans=spans)
    )
    assert rows(spikes_df) == [("ann@example.com", date(2025, 3, 7), 61, 20, 4)]


def test_change_drivers_include_dropped_model_and_skip_week_after_gap(spark, deliver):
    spans = [
        make_model_call(9, 0, model="old"),
        make_model_call(5, 0, timestamp_at(weeks=1), model="new"),
        make_model_call(7, 0, timestamp_at(weeks=3)),
    ]
    changes_df = tokens.token_change_drivers(spark, deliver(trace_spans=spans)).filter(
        "dimension = 'model'"
    )
    assert sorted_rows(changes_df, "position", "member", "change") == [
        (1, "old", -9),
        (2, "new", 5),
    ]


def test_rolling_active_users_include_dates_without_activity(spark, deliver):
    input_dir = deliver(
        log_entries=[make_entry("Search", timestamp_at(days=day)) for day in (0, 1, 40)]
    )
    counts = [
        row[2:] for row in sorted_rows(audience.active_users_rolling(spark, input_dir))
    ]
    assert counts == [(1, 1, 1)] * 2 + [(0, 1, 1)] * 6 + [(0, 0, 1)] * 23 + [
        (0, 0, 0)
    ] * 9 + [(1, 1, 1)]


def test_funnel_counts_only_ordered_steps_on_same_date(spark, deliver):
    def make_funnel_events(day, view_hour, prompt_hour, vote_hour):
        view_time, prompt_time, vote_time = (
            timestamp_at(days=day, hours=hour)
            for hour in (view_hour, prompt_hour, vote_hour)
        )
        return [
            make_page_view("home", view_time),
            chat("q", prompt_time),
            make_vote("LIKE", "t", vote_time),
        ]

    input_dir = deliver(
        log_entries=make_funnel_events(0, 5, 5, 5)
        + make_funnel_events(1, 5, 4, 6)
        + make_funnel_events(2, 4, 6, 5)
        + make_funnel_events(3, 4, 5, 24)
    )
    funnel = [
        row[1:]
        for row in sorted_rows(engagement.prompt_feedback_funnel(spark, input_dir))
    ]
    assert funnel == [(1, 1, 1), (1, 0, 0), (1, 1, 0), (1, 1, 0)]


def test_same_timestamp_policies_are_merged_and_empty_policy_revokes_all(
    spark, deliver
):
    day1, day2, day3 = (timestamp_at(days=day) for day in range(3))
    entries = [
        make_iam_policy_entry(day1, "ann"),
        make_iam_policy_entry(day1, "bob", user="zoe"),
        make_iam_policy_entry(day2, "bob", "bob"),
        make_iam_policy_entry(day3),
    ]
    changes_df = administration.engine_access_changes(
        spark, deliver(log_entries=entries)
    )
    assert sorted_rows(changes_df, "changed_at", "member", "change", "changed_by") == [
        (day1, "ann", "granted", "admin"),
        (day1, "bob", "granted", "admin"),
        (day2, "ann", "revoked", "admin"),
        (day3, "bob", "revoked", "admin"),
    ]


def test_prompts_at_change_timestamp_count_as_after(spark, deliver):
    prompts = [chat("q", timestamp_at(hours=hour)) for hour in (-25, -24, 0, 0, 23, 24)]
    usage_df = administration.usage_around_admin_changes(
        spark, deliver(log_entries=[make_iam_policy_entry(timestamp_at()), *prompts])
    )
    assert rows(usage_df, "prompts_before", "prompts_after") == [(1, 3)]


def test_reverted_agent_name_creates_new_version(spark, deliver):
    name_entries = [
        make_agent_name_entry(name, timestamp_at(days=day), method="UpdateAgent")
        for day, name in enumerate("AABA")
    ]
    views = [
        make_page_view("agent", timestamp_at(days=day), agent="a1")
        for day in (-1, 0, 1, 3, 9)
    ]
    assert sorted_rows(
        administration.agent_name_history(
            spark, deliver(log_entries=name_entries + views)
        )
    ) == [
        ("a1", 1, "A", timestamp_at(), timestamp_at(days=2), 2),
        ("a1", 2, "B", timestamp_at(days=2), timestamp_at(days=3), 0),
        ("a1", 3, "A", timestamp_at(days=3), None, 2),
    ]


def test_principal_and_device_with_same_id_are_distinct_nodes(spark, deliver):
    user_device_pairs = [("bob", "a:b"), ("ann", "a:b"), (None, "ann"), ("", "")]
    input_dir = deliver(
        log_entries=[
            make_ui_event("search", user=user, userPseudoId=device)
            for user, device in user_device_pairs
        ]
    )
    assert sorted_rows(graphs.stitch_identities(spark, input_dir)) == [
        ("device", "a:b", "ann", 2, 1),
        ("device", "ann", None, 0, 1),
        ("principal", "ann", "ann", 2, 1),
        ("principal", "bob", "ann", 2, 1),
    ]


def test_schema_profile_handles_special_keys_long_strings_and_deep_nesting(
    spark, deliver
):
    nested_array = None
    for _ in range(60):
        nested_array = [nested_array]
    payload = {
        '"-1": \\': '\\": {' * 100_000,
        "": {"x.y": -1.5e30},
        "mixed": ["a", ":", False, None, {}],
        "deep": nested_array,
    }
    input_dir = deliver(
        log_entries=[raw_entry(json.dumps(payload, separators=(" , ", " : ")))]
    )
    expected = [
        ('"-1": \\', "string", False),
        ("", "object", False),
        (".x.y", "number", False),
    ]
    expected += [
        ("mixed", "array", False),
        *[
            ("mixed[]", json_type, True)
            for json_type in ("boolean", "null", "object", "string")
        ],
    ]
    expected += [
        ("deep" + "[]" * depth, "array" if depth < 60 else "null", False)
        for depth in range(61)
    ]
    profile_df = quality.payload_schema_profile(spark, input_dir)
    assert sorted_rows(profile_df, "path", "json_type", "conflicting") == sorted(
        expected
    )
