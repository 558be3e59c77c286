"""Model load metrics: context growth, peak rates and latency."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    lit,
    max_by,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
)

from promptmeter.functions.times import to_micros, micros_between, utc_date, utc_week
from promptmeter.operators.attribution import distinct_calls
from promptmeter.scaling.ordered import (
    cumulative_histogram,
    exact_percentile,
    with_window_columns,
)


def conversation_token_growth(calls: DataFrame) -> DataFrame:
    """Number each conversation's distinct calls in order, with input token growth and a running token total."""
    valid = calls.dropna(subset=["conversation_id", "start_time"])
    ranked = with_window_columns(
        distinct_calls(
            valid, "conversation_id", "start_time", "input_tokens", "tokens"
        ).withColumn("calls", lit(1)),
        ["conversation_id"],
        ["start_time", "trace_id", "span_id"],
        running={"call_no": "calls", "running_tokens": "tokens"},
        previous={"previous_input": "input_tokens"},
    )
    growth = (col("input_tokens") - col("previous_input")).alias("input_growth")
    return ranked.select(
        "conversation_id",
        "call_no",
        "trace_id",
        "span_id",
        "input_tokens",
        growth,
        "running_tokens",
    )


def peak_token_rate(
    calls: DataFrame, window: timedelta = timedelta(minutes=1)
) -> DataFrame:
    """Compute peak tokens and calls in a sliding `window` per model and date, and the time of the token peak.

    Each call adds a positive delta at its start and a negative delta `window` later. The running sum of these deltas
    gives the totals for the window ending at each call, at a cost independent of the number of calls per window.
    """
    valid_calls = distinct_calls(
        calls.dropna(subset="start_time"),
        "model",
        unix_micros("start_time").alias("start"),
        "tokens",
    )
    call_deltas = valid_calls.selectExpr(
        "model",
        f"stack(2, start, 1, tokens, start + {to_micros(window)}, -1, -tokens) AS (instant, calls, tokens)",
    )
    deltas = call_deltas.groupBy("model", "instant").agg(
        F.sum("calls").alias("calls"),
        F.sum("tokens").alias("tokens"),
        bool_or(col("calls") > 0).alias("has_call"),
    )
    totals = with_window_columns(
        deltas,
        ["model"],
        ["instant"],
        running={"open_calls": "calls", "open_tokens": "tokens"},
    )
    first_peak = max_by("instant", struct("open_tokens", -col("instant")))
    return (
        totals.filter("has_call")
        .groupBy("model", utc_date(timestamp_micros("instant")).alias("event_date"))
        .agg(
            F.max("open_tokens").alias("peak_tokens"),
            timestamp_micros(first_peak).alias("peak_time"),
            F.max("open_calls").alias("peak_calls"),
        )
    )


def model_latency(calls: DataFrame) -> DataFrame:
    """Compute exact latency percentiles and output tokens per second by model and week, for calls with valid times."""
    duration = micros_between("start_time", "end_time").alias("duration")
    valid_calls = distinct_calls(
        calls.filter("end_time >= start_time"),
        "model",
        utc_week("start_time").alias("week"),
        duration,
        "output_tokens",
    )
    histogram = valid_calls.groupBy("model", "week", "duration").agg(
        count("*").alias("calls"),
        count("output_tokens").alias("with_output"),
        F.sum("output_tokens").alias("output"),
    )
    output_seconds = F.sum(col("duration").cast("double") * col("with_output")) / 1e6
    return (
        cumulative_histogram(histogram, ["model", "week"], "duration", "calls")
        .groupBy("model", "week")
        .agg(
            F.sum("calls").alias("calls"),
            *[
                exact_percentile("duration", percent).alias(f"p{percent}_us")
                for percent in (50, 95, 99)
            ],
            try_divide(F.sum("output"), output_seconds).alias("output_per_second"),
        )
    )
