"""Impute missing output token counts and forecast daily token usage."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    datediff,
    explode,
    expr,
    floor,
    greatest,
    lit,
    log,
    percentile,
    percentile_approx,
    sequence,
    struct,
    substring_index,
    try_divide,
    weekday,
)

from promptmeter.functions.text import null_if_empty
from promptmeter.functions.times import micros_between, utc_date
from promptmeter.operators.attribution import distinct_calls
from promptmeter.scaling.joins import lookup_join
from promptmeter.sources.scratch import materialize, measure

# Durations are binned on a log scale, in steps of about 28 percent.
_BINS_PER_LOG_UNIT = 4
_MIN_CALLS_PER_CELL = 5

# Weight of the most recent week, scaled up because Spark's weighted percentile requires integer weights.
_FULL_WEIGHT = 10**6


def impute_output_tokens(calls: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the predicted and reported output tokens for each distinct call.

    Models generate tokens at a steady rate, so the prediction is the median output of calls before `cutoff` with the
    same model and duration bin. If that group is too small, it falls back to the duration, model and global medians,
    in that order. Medians minimise absolute error and are robust to outliers.
    """
    # Fall back to the model in the span name when the attribute is missing.
    model = coalesce(null_if_empty("model"), substring_index("span_name", " ", -1))
    duration_bin = floor(
        log(micros_between("start_time", "end_time")) * _BINS_PER_LOG_UNIT
    )
    cell_keys = [
        concat(lit("both:"), col("bin").cast("string"), lit(":"), "model"),
        concat(lit("duration:"), col("bin").cast("string")),
        concat(lit("model:"), "model"),
    ]
    call_features = materialize(
        distinct_calls(
            calls,
            "start_time",
            "output_tokens",
            model.alias("model"),
            duration_bin.alias("bin"),
        )
    )
    training = call_features.filter(
        (col("start_time") < cutoff) & col("output_tokens").isNotNull()
    )
    medians = measure(
        training.select(
            explode(array(*cell_keys, lit("all"))).alias("cell"), "output_tokens"
        )
        .groupBy("cell")
        .agg(
            percentile_approx("output_tokens", 0.5, 1_000).alias("median"),
            count("*").alias("calls"),
        )
        .filter((col("calls") >= _MIN_CALLS_PER_CELL) | (col("cell") == "all"))
        .drop("calls"),
        overall=expr("max(if(cell = 'all', median, NULL))"),
    )
    scored = call_features.withColumn("estimate", lit(None).cast("double"))
    for cell_key in cell_keys:
        scored = lookup_join(
            scored.withColumn("cell", cell_key),
            medians.table,
            ["cell"],
            "left",
            medians.size_bytes,
        )
        scored = scored.withColumn("estimate", coalesce("estimate", "median")).drop(
            "median"
        )
    return scored.select(
        "trace_id",
        "span_id",
        "output_tokens",
        coalesce(col("start_time") >= cutoff, lit(False)).alias("held_out"),
        greatest(coalesce("estimate", lit(medians.metrics["overall"])), lit(0.0)).alias(
            "predicted_tokens"
        ),
    )


def forecast_daily_tokens(
    calls: DataFrame, cutoff: datetime, days: int = 7, half_life_weeks: float = 8
) -> DataFrame:
    """Return forecast and actual daily tokens per model for `days` days starting at `cutoff`, a UTC midnight.

    The forecast scales a shared weekly seasonality, estimated from totals across models, by a per-model level. Both
    use weighted medians because one long conversation can multiply a day's total. Every date since the first call is
    included, with inactive dates filled with 0. Weights halve every `half_life_weeks` but never reach 0.
    """
    cutoff_date = cutoff.astimezone(UTC).date()
    dated_calls = distinct_calls(
        calls.dropna(subset="start_time"),
        "model",
        utc_date("start_time").alias("event_date"),
        "tokens",
    )
    # Wrap the model in a struct for a null-safe join key, so calls without a model still match.
    daily = measure(
        dated_calls.groupBy(struct("model").alias("series"), "event_date").agg(
            F.sum("tokens").alias("tokens")
        ),
        earliest=F.min("event_date"),
    )
    start_date = min(daily.metrics["earliest"] or cutoff_date, cutoff_date)
    calendar = sequence(lit(start_date), lit(cutoff_date + timedelta(days - 1)))
    is_past = col("event_date") < cutoff_date
    date_spine = (
        daily.table.filter(is_past)
        .select("series")
        .distinct()
        .withColumn("event_date", explode(calendar))
    )
    filled = date_spine.join(daily.table, ["series", "event_date"], "left").fillna(0)
    series = materialize(filled.withColumn("weekday", weekday("event_date")))

    age_weeks = floor((datediff(lit(cutoff_date), "event_date") - 1) / 7)
    weight = greatest(
        F.round(_FULL_WEIGHT * F.pow(0.5, age_weeks / half_life_weeks)).cast("bigint"),
        lit(1),
    )

    def weighted_median(value: Column | str) -> Column:
        return percentile(value, 0.5, weight)

    totals = (
        series.filter(is_past)
        .groupBy("weekday", "event_date")
        .agg(F.sum("tokens").alias("tokens"))
    )
    seasonality = totals.groupBy("weekday").agg(
        weighted_median("tokens").alias("usual_total")
    )
    with_seasonality = series.join(broadcast(seasonality), "weekday", "left")
    levels = (
        with_seasonality.filter(is_past)
        .groupBy("series")
        .agg(
            weighted_median(try_divide("tokens", "usual_total")).alias("level"),
            weighted_median("tokens").alias("any_day"),
        )
    )
    forecast = greatest(
        coalesce(col("level") * col("usual_total"), "any_day"), lit(0.0)
    )
    forecast_rows = with_seasonality.filter(~is_past).join(levels, "series")
    return forecast_rows.select(
        "series.model",
        "event_date",
        forecast.alias("forecast_tokens"),
        col("tokens").alias("actual_tokens"),
    )
