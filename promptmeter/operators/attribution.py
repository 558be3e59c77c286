"""Extract model calls from trace spans and attribute each to a user and prompt."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    zeroifnull,
)

from promptmeter.functions import fields
from promptmeter.functions.documents import JsonDocument, parse_json_objects
from promptmeter.functions.text import prompt_text
from promptmeter.operators.routing import filter_methods
from promptmeter.scaling.joins import lookup_join, salted_join
from promptmeter.sources.scratch import measure

OWNER_METHODS = ("StreamAssist",)
USAGE_COLUMNS = (
    "start_time",
    "user_principal",
    "query_text",
    "conversation_id",
    "model",
    "input_tokens",
    "output_tokens",
)

# Span attribute names from the OpenTelemetry semantic conventions for generative AI.
_CONVERSATION = '["gen_ai.conversation.id"]'
_MODEL = '["gen_ai.request.model"]'
_INPUT_TOKENS = '["gen_ai.usage.input_tokens"]'
_OUTPUT_TOKENS = '["gen_ai.usage.output_tokens"]'

ATTRIBUTES = JsonDocument("attributes")

# The underscore in the LIKE pattern matches any single character. The prefix check allows predicate pushdown.
MODEL_CALL_NAME_FILTER = (
    "startswith(span_name, 'generate') AND span_name LIKE 'generate_content%'"
)


def model_calls(spans: DataFrame) -> DataFrame:
    """Return model call spans that report an input token count, preserving duplicates.

    Non-integer counts become null and the row is kept. `tokens` is the sum of both counts, treating null as 0.
    """
    parsed = parse_json_objects(
        spans.filter(MODEL_CALL_NAME_FILTER), "json_attributes", ATTRIBUTES.column
    ).filter(has_input_tokens())
    calls = parsed.withColumns(call_columns()).drop(
        "json_attributes", ATTRIBUTES.column
    )
    return calls.withColumn(
        "tokens", zeroifnull("input_tokens") + zeroifnull("output_tokens")
    )


def has_input_tokens() -> Column:
    """Check whether a span's parsed attributes contain an input token count."""
    return ATTRIBUTES.has(_INPUT_TOKENS)


def call_columns() -> dict[str, Column]:
    """Return expressions that extract model call fields from parsed attributes, keyed by column name."""
    return {
        "conversation_id": ATTRIBUTES.text(_CONVERSATION),
        "model": ATTRIBUTES.text(_MODEL),
        "input_tokens": ATTRIBUTES.whole_number(_INPUT_TOKENS),
        "output_tokens": ATTRIBUTES.whole_number(_OUTPUT_TOKENS),
    }


def distinct_calls(calls: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate calls, returning their ids and `columns`. Spans with the same trace and span id are duplicates."""
    return calls.select("trace_id", "span_id", *columns).distinct()


def owner_candidates(entries: DataFrame) -> DataFrame:
    """Extract a candidate trace owner from each entry that has a principal."""
    return entries.select(
        fields.trace_id().alias("trace_id"),
        "entry_time",
        fields.principal().alias("user_principal"),
        fields.full_prompt().alias("query_text"),
        fields.engine().alias("engine_id"),
    ).dropna(subset="user_principal")


def typed_owner_candidates(chats: DataFrame) -> DataFrame:
    """Return `owner_candidates` without `engine_id`, for rows whose `payload` is a struct and needs no parsing."""
    return chats.filter("payload.useriamprincipal IS NOT NULL").select(
        fields.trace_id().alias("trace_id"),
        "entry_time",
        col("payload.useriamprincipal").alias("user_principal"),
        prompt_text(
            "payload.request.query.text", "payload.request.query.parts.text"
        ).alias("query_text"),
    )


def choose_owners(candidates: DataFrame, through: str = "query_text") -> DataFrame:
    """Select one owner per trace, with the candidate count in `entries`.

    Candidates with a prompt rank first, then by ascending time, principal, prompt and engine. Only the columns up to
    and including `through` in that order are returned, which avoids shuffling prompts when only the principal is needed.
    Selection is associative: applying it to partial results gives the same owner as applying it to all candidates.
    """
    sort_columns = ["entry_time", "user_principal", "query_text", "engine_id"]
    output_columns = sort_columns[: sort_columns.index(through) + 1]
    top_candidate = F.min(
        struct(col("query_text").isNull().alias("no_prompt"), *output_columns)
    )
    owners = candidates.groupBy("trace_id").agg(
        top_candidate.alias("owner"), count("*").alias("entries")
    )
    return owners.select(
        "trace_id", *[f"owner.{column}" for column in output_columns], "entries"
    )


def trace_owners(
    entries: DataFrame,
    methods: Sequence[str] = OWNER_METHODS,
    through: str = "query_text",
) -> DataFrame:
    """Return the owner of each trace, selected by `choose_owners` from the entries matching `methods`."""
    return choose_owners(
        owner_candidates(filter_methods(entries, methods)), through
    ).drop("entry_time", "entries")


def token_usage(
    calls: DataFrame, owners: DataFrame, spans: DataFrame | None = None
) -> DataFrame:
    """Build the token usage view: each call with its trace owner's user and prompt, or nulls if there is no owner.

    Both sides grow with log volume, so this uses a single shuffle join. If the source `spans` are provided, they are
    used to detect skewed trace ids without any parsing.
    """
    lookup = owners.select("trace_id", "user_principal", "query_text")
    call_spans = None if spans is None else spans.filter(MODEL_CALL_NAME_FILTER)
    return salted_join(calls, lookup, ["trace_id"], counted=call_spans).select(
        *USAGE_COLUMNS
    )


def recent_token_usage(calls: DataFrame, entries: DataFrame, k: int = 5) -> DataFrame:
    """Return the latest `k` rows of the token usage view, breaking ties by the remaining columns in ascending order.

    Owners are looked up only for calls at or after the k-th latest start time, since no others can be in the top `k`.
    """
    start_times = (
        calls.select(unix_micros("start_time").alias("start"))
        .orderBy(desc("start"))
        .take(k)
    )
    if start_times and start_times[-1].start is not None:
        calls = calls.filter(
            col("start_time") >= timestamp_micros(lit(start_times[-1].start))
        )
    trace_ids = measure(calls.select("trace_id").distinct())
    candidates = owner_candidates(filter_methods(entries, OWNER_METHODS))
    owners = choose_owners(
        lookup_join(
            candidates, trace_ids.table, ["trace_id"], "semi", trace_ids.size_bytes
        )
    )
    usage = lookup_join(calls, owners, ["trace_id"]).select(*USAGE_COLUMNS)
    return usage.orderBy(desc("start_time"), *USAGE_COLUMNS[1:]).limit(k)
