"""Split conversations into training windows within a token budget, using only Spark expressions.

Prefix sums of token counts divide a conversation into strides. The turns that start in a stride form one window,
prefixed by the system turn and as much preceding history as fits. If the last turn would exceed the budget, it moves
to its own window. Every turn is new in exactly one window, and is a training target only in that window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    first,
    greatest,
    lit,
    octet_length,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
    when,
)

from promptmeter.llm.chat_template import Template
from promptmeter.scaling.joins import lookup_join
from promptmeter.scaling.ordered import with_window_columns
from promptmeter.sources.scratch import materialize, measure

DEFAULT_TEMPLATE = Template()

_ORDER = ("turn", "role", "text", "tokens")
_BYTES_PER_TOKEN = 3
_MARKUP_TOKENS = 4


def format_conversations(
    turns: DataFrame,
    max_tokens: int = 1024,
    history_tokens: int = 256,
    template: Template = DEFAULT_TEMPLATE,
    text_tokens: Column | None = None,
    turns_per_task: int = 10_000,
) -> DataFrame:
    """Format `turns` (`conv_id`, `turn`, `role`, `text`) into one row per training window.

    Each row has `conv_id`, `first_turn` (the zero-based index of its first new turn), the formatted `text`, `tokens`,
    the number of leading `repeated_turns`, and `loss_spans`: the zero-based `start` and the `length`, in code points,
    of each new assistant text. The repeated turns are the conversation's opening system turn, if any, and up to
    `history_tokens` of whole turns. A turn counts as `text_tokens` (default: one per three bytes) plus four for markup.

    Turns are never truncated or dropped. A window exceeds `max_tokens`, and is flagged `over_budget`, only if a single
    turn does not fit alongside the system turn, or if the system turn uses more than half of the budget.

    Null roles and texts are treated as empty, null turn numbers sort first, and null `conv_id`s form one conversation.
    Ties are broken by role and text, and duplicate rows are kept as separate turns. Other columns are ignored, and
    empty input gives empty output. Conversations longer than `turns_per_task` turns have their running totals computed
    in blocks, with the same result.
    """
    if max_tokens < 2 or not 0 <= 4 * history_tokens <= max_tokens:
        raise ValueError(
            "The budget must be at least 2, and the history at most a quarter of it."
        )
    text_tokens = (
        ceil(octet_length("text") / _BYTES_PER_TOKEN)
        if text_tokens is None
        else text_tokens
    )
    df = turns.select(
        "conv_id",
        # Wrap the id in a struct for a null-safe join key.
        struct("conv_id").alias("conversation"),
        "turn",
        *[coalesce(name, lit("")).alias(name) for name in ("role", "text")],
        (greatest(text_tokens, lit(0)) + _MARKUP_TOKENS).cast("long").alias("tokens"),
    )
    sizes = df.groupBy("conv_id").count()
    hot_keys = measure(
        sizes.filter(col("count") > turns_per_task).select(
            struct("conv_id").alias("conversation")
        )
    )
    if not hot_keys.rows:
        return _build_windows(
            _running_totals_single_task(df), max_tokens, history_tokens, template
        )
    regular, skewed = (
        lookup_join(df, hot_keys.table, ["conversation"], how, hot_keys.size_bytes)
        for how in ("anti", "semi")
    )
    return _build_windows(
        _running_totals_single_task(regular), max_tokens, history_tokens, template
    ).unionByName(
        _build_windows(
            _running_totals_by_block(skewed), max_tokens, history_tokens, template
        )
    )


def loss_texts(
    text: Column, loss_spans: Column, template: Template = DEFAULT_TEMPLATE
) -> Column:
    """Extract and unescape the text of each loss span in a window, in order."""
    return transform(
        loss_spans,
        lambda span: template.unescape(
            substring(text, span["start"] + 1, span["length"])
        ),
    )


def _running_totals_single_task(turns: DataFrame) -> DataFrame:
    """Add each turn's one-based `number`, the running token `total`, and the opening `system` turn, if any."""
    running_window = (
        Window.partitionBy("conv_id")
        .orderBy(*_ORDER)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return turns.withColumns(
        {
            "number": count("*").over(running_window),
            "total": F.sum("tokens").over(running_window),
            "system": first(
                when(col("role") == "system", struct("text", "tokens"))
            ).over(running_window),
        }
    )


def _running_totals_by_block(turns: DataFrame) -> DataFrame:
    """Compute the same columns as `_running_totals_single_task` for conversations of any length.

    The input partition id is a tiebreaker, so even identical turns can be split across blocks.
    """
    with_origin = turns.withColumns({"one": lit(1), "origin": spark_partition_id()})
    running_sums = {"number": "one", "total": "tokens"}
    totals = materialize(
        with_window_columns(
            with_origin, ["conversation"], [*_ORDER, "origin"], running=running_sums
        )
    )
    system_turns = totals.filter("number = 1 AND role = 'system'")
    return lookup_join(
        totals,
        system_turns.selectExpr("conversation", "struct(text, tokens) AS system"),
        ["conversation"],
    )


def _build_windows(
    totals: DataFrame, max_tokens: int, history_tokens: int, template: Template
) -> DataFrame:
    # Token offsets exclude the system turn, so its own offset is negative. The first stride needs no history, so it
    # is longer by `history_tokens`.
    with_stride = totals.selectExpr(
        "*",
        "total - tokens - zeroifnull(system.tokens) AS start",
        f"greatest({max_tokens} - zeroifnull(system.tokens), {max_tokens // 2}) AS room",
        f"greatest(start - {history_tokens}, 0) div (room - {history_tokens}) AS own_stride",
        f"if(start >= (own_stride + 1) * (room - {history_tokens}), own_stride + 1, own_stride) AS last_stride",
    ).withColumn("stride", explode(sequence("own_stride", "last_stride")))
    turn = struct(
        "number",
        "start",
        "tokens",
        expr("stride = own_stride AS new"),
        expr("role = 'assistant' AS target"),
        template.header(col("role")).alias("header"),
        template.escape(col("text")).alias("body"),
    )
    strides = with_stride.groupBy("conv_id", "stride", "room").agg(
        sort_array(collect_list(turn)).alias("turns"), first("system").alias("system")
    )

    # Drop strides in which no turn starts, since they contain only history.
    nonempty_strides = strides.withColumn(
        "own", expr("filter(turns, turn -> turn.new)")
    ).filter("size(own) > 0")
    dialog_sql = "filter(own, turn -> turn.start >= 0)"
    split_last_sql = "array(slice(own, 1, size(own) - 1), slice(own, -1, 1))"
    windows = nonempty_strides.selectExpr(
        "*",
        f"explode(if({_token_sum_sql(dialog_sql)} <= room OR size({dialog_sql}) = 1, array(own), {split_last_sql})) AS new",
    )
    history_start_sql = f"greatest(0, new[0].start - {history_tokens}, new[0].start + {_token_sum_sql('new')} - room)"
    return _render(
        windows.selectExpr(
            "conv_id",
            "new",
            "if(new[0].number > 1, system, NULL) AS system",
            f"filter(turns, turn -> turn.number < new[0].number AND turn.start >= {history_start_sql}) AS history",
        ),
        max_tokens,
        template,
    )


def _render(windows: DataFrame, max_tokens: int, template: Template) -> DataFrame:
    end_marker = lit(template.end)

    def render_turns(turns_col: str) -> Column:
        return array_join(
            transform(
                turns_col, lambda turn: concat(turn["header"], turn["body"], end_marker)
            ),
            "",
        )

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["end"] + F.length(turn["header"])
        length = F.length(turn["body"])
        appended = array_append(
            acc["spans"], struct(start.alias("start"), length.alias("length"))
        )
        spans = when(turn["target"], appended).otherwise(acc["spans"])
        return struct(
            (start + length + F.length(end_marker)).alias("end"), spans.alias("spans")
        )

    system_text = concat(
        template.header(lit("system")), template.escape(col("system.text")), end_marker
    )
    empty_spans = array().cast("array<struct<start: int, length: int>>")
    initial_state = struct(
        F.length("repeated").alias("end"), empty_spans.alias("spans")
    )
    tokens = expr(
        f"zeroifnull(system.tokens) + {_token_sum_sql('history')} + {_token_sum_sql('new')}"
    )
    return windows.withColumn(
        "repeated", concat_ws("", system_text, render_turns("history"))
    ).select(
        "conv_id",
        expr("new[0].number - 1 AS first_turn"),
        concat("repeated", render_turns("new")).alias("text"),
        aggregate("new", initial_state, accumulate_spans)["spans"].alias("loss_spans"),
        expr("size(history) + int(system IS NOT NULL) AS repeated_turns"),
        tokens.alias("tokens"),
        (tokens > max_tokens).alias("over_budget"),
    )


def _token_sum_sql(turns_sql: str) -> str:
    return f"aggregate({turns_sql}, 0L, (sum, counted) -> sum + counted.tokens)"
