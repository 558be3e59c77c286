"""Reports on token usage and model load."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from promptmeter.operators import model_load, span_times, token_reports
from promptmeter.operators.costs import Rate, cost_statement
from promptmeter.plans.inputs import Inputs

# Default price list: model, effective date, and prices per million input and output tokens.
PRICES = (
    Rate("quillon-2-fast", date(2025, 1, 1), 0.35, 2.10),
    Rate("quillon-2-fast", date(2025, 3, 24), 0.22, 1.70),
    Rate("quillon-2-deep", date(2025, 1, 1), 1.40, 9.00),
    Rate("quillon-2-deep", date(2025, 4, 7), 1.65, 11.00),
    Rate("quillon-1-lite", date(2025, 1, 1), 0.08, 0.45),
    Rate("tessary-large", date(2025, 3, 10), 1.90, 7.30),
)


def tokens_by_user_model(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate calls, input tokens and output tokens by user and model."""
    inputs = Inputs(spark, folder)
    return token_reports.tokens_by_user_model(inputs.calls(), inputs.owners())


def tokens_per_prompt(spark: SparkSession, folder: str) -> DataFrame:
    """Sum tokens per prompt, streaming or non-streaming, across all model calls it triggered."""
    inputs = Inputs(spark, folder)
    return token_reports.tokens_per_prompt(inputs.calls(), inputs.chat_owners())


def token_attribution_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Report daily tokens attributed to a user, and unattributed tokens by reason."""
    inputs = Inputs(spark, folder)
    return token_reports.attribution_gaps(inputs.calls(), inputs.activity())


def tokens_by_engine_day(spark: SparkSession, folder: str) -> DataFrame:
    """Report daily token usage per engine, with shares and month-to-date totals."""
    inputs = Inputs(spark, folder)
    return token_reports.tokens_by_engine_day(inputs.calls(), inputs.chat_owners())


def token_cost_statement(
    spark: SparkSession, folder: str, prices: Sequence[Rate] = PRICES
) -> DataFrame:
    """Compute monthly cost per engine and model at each date's effective rates, listing unpriced usage separately."""
    inputs = Inputs(spark, folder)
    return cost_statement(inputs.calls(), inputs.chat_owners(), prices)


def token_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate token and user counts by week, user domain and model, including all subtotals."""
    inputs = Inputs(spark, folder)
    return token_reports.token_subtotals(inputs.calls(), inputs.owners())


def token_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten models, engines and users driving each week-over-week change in token usage."""
    inputs = Inputs(spark, folder)
    return token_reports.weekly_token_changes(inputs.calls(), inputs.chat_owners())


def token_spike_days(spark: SparkSession, folder: str) -> DataFrame:
    """Find the dates on which a user's token usage exceeded three times their baseline."""
    inputs = Inputs(spark, folder)
    return token_reports.token_spike_days(
        inputs.calls(), inputs.chat_owners("user_principal")
    )


def conversation_token_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Track the growth of context size and token usage across the calls in each conversation."""
    return model_load.conversation_token_growth(Inputs(spark, folder).calls())


def peak_token_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute peak tokens and calls per minute by model and date, for quota planning."""
    return model_load.peak_token_rate(Inputs(spark, folder).calls())


def model_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact latency percentiles and output throughput by model and week."""
    return model_load.model_latency(Inputs(spark, folder).calls())


def trace_time_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Break down weekly trace time by model call, tool and agent step, without double-counting nested spans."""
    return span_times.time_breakdown(Inputs(spark, folder).spans())
