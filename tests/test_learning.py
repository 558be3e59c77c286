"""ML jobs beat their baselines on held-out data, avoid leakage past the cutoff, and handle edge-case rows."""

import math
import re
from collections import Counter, defaultdict
from datetime import date, timedelta
from random import Random
from statistics import mean, median

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds

from promptmeter.learning import answers, tokens, users
from promptmeter.learning.prompts import cluster_prompt_topics
from promptmeter.operators.ui_events import page_views
from promptmeter.plans import learned
from promptmeter.plans.inputs import Inputs
from promptmeter.plans.learned import FORECAST_CUTOFF, TRAINING_CUTOFF
from tests.support.compare import assert_same_table, rows, sorted_rows, sql_rows
from tests.support.logs import (
    timestamp_at,
    make_model_call,
    chat,
    make_page_view,
    make_vote,
)

SPLIT_CUTOFF_SQL = "TIMESTAMPTZ '2025-03-31 00:00:00+00'"


@pytest.fixture
def sample(sample_root):
    return str(sample_root / "sf0.1")


def compute_roc_auc(predictions):
    """Compute ROC AUC from (score, label) pairs."""
    scores, labels = map(np.array, zip(*predictions))
    positives = labels.sum()
    return (
        (pd.Series(scores).rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


def get_viewed_agents(input_dir, comparison_op):
    agents_by_user = defaultdict(set)
    views_sql = "SELECT principal, agent_id FROM page_views WHERE principal || agent_id IS NOT NULL"
    for principal, agent in sql_rows(
        f"{views_sql} AND entry_time {comparison_op} {SPLIT_CUTOFF_SQL}", input_dir
    ):
        agents_by_user[principal].add(agent)
    return agents_by_user


def test_dislike_predictions_meet_auc_and_calibration_thresholds(spark, sample):
    labeled = [
        row[1:]
        for row in rows(learned.predict_dislikes(spark, sample))
        if row[2] is not None
    ]
    assert len(labeled) >= 500 and compute_roc_auc(labeled) >= 0.68
    assert mean(score for score, _ in labeled) == pytest.approx(
        mean(label for _, label in labeled), abs=0.05
    )


def test_scores_every_post_cutoff_answer_on_edge_cases(spark, odd_folder):
    expected_sql = f"""
        SELECT answer_token, feedback_type = 'DISLIKE' FROM answers LEFT JOIN final_votes ON answer_token = assist_token
        WHERE entry_time >= {SPLIT_CUTOFF_SQL}"""
    predictions = sorted_rows(learned.predict_dislikes(spark, odd_folder))
    assert [(token, label) for token, _, label in predictions] == sorted(
        sql_rows(expected_sql, odd_folder)
    )
    assert all(0 <= score <= 1 for _, score, _ in predictions)


def test_training_excludes_votes_on_post_cutoff_answers(inputs):
    holdout = [chat("q", timestamp_at(days=2), token=f"new-{n}") for n in range(9)] + [
        make_vote("DISLIKE", f"new-{n}") for n in range(9)
    ]
    job_inputs = inputs(
        log_entries=[
            chat("q", token="a"),
            chat("q", token="b"),
            make_vote("LIKE", "a"),
            make_vote("LIKE", "b"),
            *holdout,
        ]
    )
    predictions_df = answers.predict_dislikes(
        job_inputs.activity(), job_inputs.calls(), timestamp_at(days=1)
    )
    assert rows(predictions_df, "dislike_probability", "disliked") == [(0.25, True)] * 9


def test_groups_comments_by_shared_phrase(inputs):
    comments = ["Could not open my budget file"] * 2 + [
        "could not open my deck",
        "no source for this",
        "No source!",
        "meh",
    ]
    votes = [
        make_vote("DISLIKE", f"t{n}", comment=comment)
        for n, comment in enumerate(comments)
    ]
    ignored_votes = [
        make_vote("LIKE", "x", comment="no source"),
        make_vote("DISLIKE", "y", comment=" "),
        make_vote("DISLIKE", "z"),
    ]
    null_engine_vote = make_vote("DISLIKE", "w", comment="again no source", engine=None)
    themes_df = answers.dislike_comment_themes(
        inputs(
            log_entries=[*votes, *votes, *ignored_votes, null_engine_vote]
        ).activity(),
        examples=1,
    )
    assert sorted_rows(themes_df) == [
        (None, "no source", 1, 1, ["again no source"]),
        ("e1", answers.OTHER_THEME, 1, 1, ["meh"]),
        ("e1", "could not open", 3, 2, ["Could not open my budget file"]),
        ("e1", "no source", 2, 2, ["No source!"]),
    ]


def test_imputation_beats_global_median_baseline(spark, sample):
    labeled = [
        row[2:]
        for row in rows(learned.impute_output_tokens(spark, sample))
        if row[2] is not None
    ]
    train_median = median(actual for actual, held_out, _ in labeled if not held_out)
    errors = [
        (abs(actual - predicted), abs(actual - train_median))
        for actual, held_out, predicted in labeled
        if held_out
    ]
    model_mae, baseline_mae = np.mean(errors, axis=0)
    assert len(errors) >= 2_000 and model_mae <= 0.65 * baseline_mae


def test_imputation_covers_every_call_on_edge_cases(spark, odd_folder):
    expected_sql = f"SELECT trace_id, span_id, output_tokens, (start_time >= {SPLIT_CUTOFF_SQL}) IS TRUE FROM distinct_calls"
    predictions = sorted_rows(learned.impute_output_tokens(spark, odd_folder))
    assert [row[:4] for row in predictions] == sorted(
        sql_rows(expected_sql, odd_folder)
    )
    assert all(0 <= row[4] < math.inf for row in predictions)


def test_imputation_ignores_outputs_after_cutoff(inputs):
    calls_df = inputs(
        trace_spans=[make_model_call(1, 10)]
        + [
            make_model_call(1, 999, timestamp_at(days=2), model="unseen")
            for _ in range(9)
        ]
    ).calls()
    assert (
        rows(
            tokens.impute_output_tokens(calls_df, timestamp_at(days=1)),
            "predicted_tokens",
        )
        == [(10.0,)] * 10
    )


def test_forecast_beats_per_model_mean_baseline(spark, sample):
    totals_sql = (
        "SELECT model, sum(tokens)::DOUBLE, min(event_date) FROM distinct_calls"
    )
    totals = sql_rows(
        f"{totals_sql} WHERE event_date < '{FORECAST_CUTOFF.date()}' GROUP BY 1", sample
    )
    num_days = (
        FORECAST_CUTOFF.date() - min(first_date for _, _, first_date in totals)
    ).days
    means = {model: total / num_days for model, total, _ in totals}
    forecast = rows(learned.forecast_daily_tokens(spark, sample))
    errors = [
        (abs(predicted - actual), abs(means[model] - actual))
        for model, _, predicted, actual in forecast
    ]
    forecast_error, baseline_error = np.median(errors, axis=0)
    assert len(forecast) == 7 * len(means) and forecast_error <= baseline_error


def test_forecast_captures_weekly_seasonality_and_ignores_outliers_and_future_data(
    inputs,
):
    seasonal_calls = [
        make_model_call(
            100 if day % 7 < 5 else 10, 0, timestamp_at(days=day), model=None
        )
        for day in range(21)
    ]
    noise_calls = [
        make_model_call(9_000, 0, timestamp_at(days=2), model=None),
        make_model_call(777, 0, timestamp_at(days=21), model=None),
        make_model_call(5, 0, timestamp_at(days=22)),
    ]
    forecast_df = tokens.forecast_daily_tokens(
        inputs(trace_spans=seasonal_calls + noise_calls).calls(), timestamp_at(days=21)
    )
    assert sorted_rows(forecast_df) == [
        (
            None,
            date(2025, 3, 24) + timedelta(day),
            pytest.approx(100 if day < 5 else 10),
            777 if day == 0 else 0,
        )
        for day in range(7)
    ]


def test_forecast_includes_older_dates_with_lower_weight(inputs):
    def compute_mean_forecast(tokens_for_day):
        job_inputs = inputs(
            trace_spans=[
                make_model_call(
                    tokens_for_day(day),
                    0,
                    timestamp_at(days=day),
                    model=str(tokens_for_day),
                )
                for day in range(175)
            ]
        )
        forecast_df = tokens.forecast_daily_tokens(
            job_inputs.calls().where(col("model") == str(tokens_for_day)),
            timestamp_at(days=175),
        )
        return mean(value for (value,) in rows(forecast_df, "forecast_tokens"))

    # The last eight weeks are the same in both histories.
    growth_forecast = compute_mean_forecast(lambda day: day // 7 + 1)
    high_history_forecast = compute_mean_forecast(
        lambda day: day // 7 + 1 if day >= 119 else 99
    )
    assert 13 < growth_forecast < high_history_forecast


def test_forecast_mae_beats_baseline_on_100k_calls(spark):
    # Synthetic calls: four models, low weekend traffic, and heavy-tailed token counts.
    rng = np.random.default_rng(1)
    day_weights = np.tile([5, 6, 6, 5, 4, 1, 1], 6) * rng.uniform(0.85, 1.15, 42)
    calls_pdf = pd.DataFrame(
        {
            "day": rng.choice(42, 125_000, p=day_weights / day_weights.sum()),
            "model": rng.choice(list("abcd"), 125_000, p=[0.6, 0.25, 0.1, 0.05]),
            "tokens": rng.lognormal(6, 1.5, 125_000).astype(int),
        }
    )
    spans_df = spark.createDataFrame(
        pa.Table.from_pandas(calls_pdf.rename_axis("span_id").reset_index())
    )
    timestamped_df = spans_df.withColumn(
        "start_time",
        timestamp_seconds(timestamp_at().timestamp() + col("day") * 86_400),
    )
    forecast = rows(
        tokens.forecast_daily_tokens(
            timestamped_df.withColumn("trace_id", lit("t")), timestamp_at(days=35)
        )
    )
    means = calls_pdf[calls_pdf.day < 35].groupby("model").tokens.sum() / 35
    errors = [
        (abs(predicted - actual), abs(means[model] - actual))
        for model, _, predicted, actual in forecast
    ]
    forecast_mae, baseline_mae = np.mean(errors, axis=0)
    assert (calls_pdf.day < 35).sum() >= 100_000 and forecast_mae <= 0.8 * baseline_mae


def test_within_topic_similarity_exceeds_overall_similarity(spark, sample):
    prompts = rows(learned.cluster_prompt_topics(spark, sample), "prompt", "topic")
    documents = [
        ({word.lower() for word in re.findall(r"[^\W\d_]+", prompt)}, topic)
        for prompt, topic in prompts
    ]
    doc_freq = Counter(word for words, _ in documents for word in words)
    topic_sizes = Counter(topic for _, topic in documents)
    vector_sums = defaultdict(Counter)
    for words, topic in documents:
        weights = {word: math.log(len(documents) / doc_freq[word]) for word in words}
        norm = math.hypot(*weights.values())
        for group in (topic, "all"):
            vector_sums[group].update(
                {word: weight / norm for word, weight in weights.items()}
            )

    def mean_cosine(groups):
        dot_product_sum = sum(
            value**2 for group in groups for value in vector_sums[group].values()
        ) - sum(groups.values())
        return dot_product_sum / sum(size * (size - 1) for size in groups.values())

    assert (
        set(topic_sizes) <= set(range(12))
        and max(topic_sizes.values()) <= len(documents) / 2
    )
    assert mean_cosine(topic_sizes) >= 2.5 * mean_cosine({"all": len(documents)})


def test_prompts_cluster_by_subject_not_template(spark, inputs):
    subjects = [
        [f"{subject}{a}{b}" for a in "abcdefgh" for b in "abcdefghij"]
        for subject in ("pay", "travel")
    ]
    templates = ["how do I change my {} {} {} {}", "please summarize these {} {} {} {}"]
    rng = Random(1)
    prompts = [
        template.format(*rng.sample(subject, 4))
        for template in templates
        for subject in subjects * 400
    ]
    clustered_df = cluster_prompt_topics(
        inputs(log_entries=[*map(chat, prompts)]).activity(), topics=2
    )
    agreement = mean(
        ("travel" in prompt) == topic for prompt, _, topic in rows(clustered_df)
    )
    assert max(agreement, 1 - agreement) > 0.95


@pytest.mark.parametrize("count", [240, 2_400])
def test_balanced_subjects_map_to_distinct_topics_at_any_size(spark, deliver, count):
    def encode_as_letters(number):
        return str(number).translate(str.maketrans("0123456789", "abcdefghij"))

    entries = [
        chat(
            f"tell me about subject{encode_as_letters(n % 12)} detail{encode_as_letters(n)}"
        )
        for n in range(count)
    ]
    clustered = rows(
        learned.cluster_prompt_topics(spark, deliver(log_entries=entries)),
        "prompt",
        "topic",
    )
    assert (
        len({(prompt.split()[3], topic) for prompt, topic in clustered})
        == len({row[1] for row in clustered})
        == 12
    )


def test_assigns_topic_to_every_prompt_with_words_on_edge_cases(spark, odd_folder):
    expected_sql = r"""
        SELECT full_prompt, count(*) FROM chat_entries
        WHERE full_prompt[:2] <> '{"' AND regexp_matches(full_prompt, '\pL') GROUP BY 1"""
    clustered = sorted_rows(learned.cluster_prompt_topics(spark, odd_folder))
    assert [row[:2] for row in clustered] == sorted(sql_rows(expected_sql, odd_folder))


def test_prompts_with_the_same_words_share_a_topic(spark, deliver):
    prompts = ["budget plan", " Budget\tPLAN?", "travel rules", "travel 4 rules"]
    topics = dict(
        rows(
            learned.cluster_prompt_topics(
                spark, deliver(log_entries=[*map(chat, prompts)])
            ),
            "prompt",
            "topic",
        )
    )
    assert (
        topics[prompts[0]]
        == topics[prompts[1]]
        != topics[prompts[2]]
        == topics[prompts[3]]
    )


@pytest.mark.parametrize("prompts", [["one"], ["same", "Same!"], ["a b", "c", "d"]])
def test_too_few_prompts_yield_single_topic(spark, deliver, prompts):
    clustered_df = learned.cluster_prompt_topics(
        spark, deliver(log_entries=[chat(prompt) for prompt in prompts])
    )
    assert rows(clustered_df, "topic") == [(0,)] * len(prompts)


def test_segments_explain_most_of_the_variance(spark, sample):
    segments_pdf = learned.segment_users(spark, sample).drop("principal").toPandas()
    shares_pdf = segments_pdf.drop(columns="segment")
    within_cluster_sse = (
        ((shares_pdf - segments_pdf.groupby("segment").transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert set(segments_pdf.segment) == set(range(5))
    assert (
        within_cluster_sse
        <= 0.45 * ((shares_pdf - shares_pdf.mean()) ** 2).to_numpy().sum()
    )


def test_activity_shares_match_sql_on_edge_cases(spark, odd_folder):
    expected_sql = """
        SELECT principal, avg((method IN ('StreamAssist', 'Assist'))::INT),
            avg((method IN ('Search', 'AnswerQuery'))::INT),
            avg((method = 'WriteUserEvent')::INT), avg((product = 'notebook')::INT)
        FROM routed_entries WHERE principal IS NOT NULL GROUP BY 1"""
    expected = {
        user: pytest.approx((*shares, 1 - sum(shares)))
        for user, *shares in sql_rows(expected_sql, odd_folder)
    }
    assert {
        row[0]: row[1:6] for row in rows(learned.segment_users(spark, odd_folder))
    } == expected


def test_lapse_predictions_meet_auc_threshold_without_leakage(spark, sample):
    predictions = sorted_rows(learned.predict_user_lapse(spark, sample))
    assert (
        len(predictions) >= 500
        and compute_roc_auc([row[1:] for row in predictions]) >= 0.72
    )
    history_only_df = users.predict_user_lapse(
        Inputs(spark, sample).routed().where(col("entry_time") < TRAINING_CUTOFF),
        TRAINING_CUTOFF,
    )
    assert [row[1] for row in sorted_rows(history_only_df)] == pytest.approx(
        [row[1] for row in predictions], abs=1e-9
    )


def test_lapse_predictions_on_edge_cases(spark, odd_folder):
    expected_sql = f"""
        SELECT principal, count(*) FILTER (entry_time >= {SPLIT_CUTOFF_SQL} AND entry_time < {SPLIT_CUTOFF_SQL} + INTERVAL 14 DAYS) = 0
        FROM routed_entries WHERE principal IS NOT NULL GROUP BY 1 HAVING min(entry_time) < {SPLIT_CUTOFF_SQL}"""
    predictions = sorted_rows(learned.predict_user_lapse(spark, odd_folder))
    assert [(user, lapsed) for user, _, lapsed in predictions] == sorted(
        sql_rows(expected_sql, odd_folder)
    )
    assert all(0 <= score <= 1 for _, score, _ in predictions)


def test_recommendations_beat_popularity_baseline(spark, sample):
    train_views = get_viewed_agents(sample, "<")
    holdout_views = get_viewed_agents(sample, ">=")
    visitor_counts = Counter(agent for seen in train_views.values() for agent in seen)
    popular_agents = sorted(
        visitor_counts, key=lambda agent: (-visitor_counts[agent], agent)
    )
    baseline_hits = sum(
        bool({*[a for a in popular_agents if a not in seen][:5]} & holdout_views[user])
        for user, seen in train_views.items()
    )
    hits = {
        user
        for user, _, agent in rows(learned.recommend_agents(spark, sample))
        if agent in holdout_views[user]
    }
    assert len(hits) >= 2 * baseline_hits > 0


def test_recommends_up_to_five_unseen_agents_per_user_on_edge_cases(spark, odd_folder):
    train_views = get_viewed_agents(odd_folder, "<")
    recommendations = sorted_rows(learned.recommend_agents(spark, odd_folder))
    assert {user for user, _, _ in recommendations} <= train_views.keys()
    for user, seen in train_views.items():
        candidates = set().union(*train_views.values()) - seen
        ranks = {
            agent: position
            for principal, position, agent in recommendations
            if principal == user
        }
        assert ranks.keys() <= candidates and list(ranks.values()) == list(
            range(1, min(5, len(candidates)) + 1)
        )


def test_recommendations_rank_co_viewed_agents_first_and_ignore_post_cutoff_views(
    inputs,
):
    visits = {"ann": "a", "bob": "ab", "cy": "p", "di": "p", "eve": "pq"}
    train_views = [
        make_page_view("agent", user=user, agent=agent)
        for user, agents in visits.items()
        for agent in agents
    ]
    history_only_df = users.recommend_agents(
        page_views(inputs(log_entries=train_views).activity()), timestamp_at(days=1)
    )
    assert sorted_rows(
        history_only_df.where("principal = 'ann'"), "position", "agent_id"
    ) == [(1, "b"), (2, "p"), (3, "q")]
    holdout_views = [
        make_page_view("agent", timestamp_at(days=1), "ann", agent) for agent in "bz"
    ]
    assert_same_table(
        users.recommend_agents(
            page_views(inputs(log_entries=holdout_views).activity()),
            timestamp_at(days=1),
        ),
        history_only_df,
    )


def test_least_viewed_agent_affects_recommendations(inputs):
    visits = {"ann": "aaabbbcccd", "bob": "ddx", "cy": "p", "di": "p"}
    views = [
        make_page_view("agent", user=user, agent=agent)
        for user, agents in visits.items()
        for agent in agents
    ]
    recommendations_df = users.recommend_agents(
        page_views(inputs(log_entries=views).activity()), timestamp_at(days=1)
    )
    assert sorted_rows(
        recommendations_df.where("principal = 'ann'"), "position", "agent_id"
    ) == [(1, "x"), (2, "p")]
