"""Token cost calculation."""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    from_json,
    get,
    lit,
    trunc,
    try_element_at,
)

from promptmeter.frames import sum_columns
from promptmeter.functions.times import utc_date
from promptmeter.operators.attribution import distinct_calls

MAX_RATES = 10_000


class Rate(NamedTuple):
    """A model's prices per million input and output tokens, effective from `first_date` until its next rate."""

    model: str
    first_date: date
    input_price: float
    output_price: float


def cost_statement(
    calls: DataFrame, owners: DataFrame, rates: Sequence[Rate]
) -> DataFrame:
    """Aggregate distinct calls, tokens and cost per month, engine and model, at the rate effective on each call's date.

    Calls without a model, timestamp or rate are reported as unpriced rather than free. `cost` is null if every call in
    a group is unpriced. Raises `ValueError` if two rates have the same model and `first_date`.
    """
    token_columns = ("input_tokens", "output_tokens", "tokens")
    usage_with_rates = (
        distinct_calls(
            calls, "model", utc_date("start_time").alias("event_date"), *token_columns
        )
        .groupBy("trace_id", "model", "event_date")
        .agg(count("*").alias("calls"), *sum_columns(*token_columns))
        .withColumn("rate", _effective_rate(rates))
    )
    return (
        usage_with_rates.join(owners, "trace_id", "left")
        .groupBy(trunc("event_date", "month").alias("month"), "engine_id", "model")
        .agg(
            *sum_columns("calls", "tokens"),
            *[
                expr(f"sum(if(rate IS NULL, {name}, 0)) AS unpriced_{name}")
                for name in ("calls", "tokens")
            ],
            expr(
                "sum(input_tokens * rate.input_price + output_tokens * rate.output_price) / 1e6 AS cost"
            ),
        )
    )


def _effective_rate(rates: Sequence[Rate]) -> Column:
    """Look up the rate for a row's `model` and `event_date`. Rates are configuration, embedded as a single literal."""
    if len({(rate.model, rate.first_date) for rate in rates}) < len(rates):
        raise ValueError("The price list has two rates for one model and first date.")
    if len(rates) > MAX_RATES:
        raise ValueError(f"A price list may have at most {MAX_RATES} rates.")
    rates_by_model: dict[str, list[dict]] = {}
    for rate in sorted(rates, reverse=True):
        rates_by_model.setdefault(rate.model, []).append(rate._asdict())
    rate_map = from_json(
        lit(json.dumps(rates_by_model, default=date.isoformat)),
        "map<string, array<struct<first_date: date, input_price: double, output_price: double>>>",
    )
    candidates = F.filter(
        try_element_at(rate_map, "model"),
        lambda rate: rate["first_date"] <= col("event_date"),
    )
    return get(candidates, 0)
