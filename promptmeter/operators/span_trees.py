"""Traversal and aggregation of the span trees within traces.

A single trace may contain a third of all spans and depth is unbounded, so traces are never collected into one task.
Instead, this module uses pointer jumping: each span points to an ancestor, and each iteration doubles the pointer's
distance with one join. A depth of d takes about log2(d) iterations, each processing only the unresolved spans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, try_sum, zeroifnull

from promptmeter.operators.attribution import model_calls
from promptmeter.scaling.joins import lookup_join
from promptmeter.sources.scratch import MaterializedTable, measure

_SPAN_KEYS = ["trace_id", "span_id"]


def span_tree_depths(spans: DataFrame) -> DataFrame:
    """Return each distinct span with its topmost ancestor, its depth below that ancestor, and its ancestry status.

    `status` is `rooted` if the topmost span has no parent and `orphaned` if its parent is missing. It is `cyclic` if
    the parent chain enters a cycle, in which case `top_span_id` and `depth` are null.
    """
    num_unresolved = expr("count_if(status IS NULL)")
    edges = spans.select(*_SPAN_KEYS, "parent_span_id").distinct()
    state = measure(
        edges.selectExpr(
            *_SPAN_KEYS,
            "if(parent_span_id IS NULL, 'rooted', NULL) AS status",
            "span_id AS top_span_id",
            "0 AS depth",
            "parent_span_id AS next_id",
        ),
        climbing=num_unresolved,
    )
    resolved = state.table.filter("status IS NOT NULL").drop("next_id")
    ancestors = state.table
    while state.metrics["climbing"]:
        state = measure(
            _jump_pointers(
                state.table.filter("status IS NULL"), ancestors, 2 * state.size_bytes
            ),
            climbing=num_unresolved,
        )
        if state.metrics["climbing"] == state.rows:
            # An acyclic chain always resolves its shallowest unresolved span, so all remaining chains are cyclic.
            cyclic = state.table.selectExpr(*_SPAN_KEYS, "'cyclic' AS status")
            return resolved.unionByName(cyclic, allowMissingColumns=True)
        newly_resolved = state.table.filter("status IS NOT NULL")
        resolved = resolved.unionByName(newly_resolved.select(*resolved.columns))
        # A previously resolved span can only be a jump target again if it was one in this iteration.
        targets = newly_resolved.selectExpr(
            "trace_id",
            "via_id AS span_id",
            "status",
            "top_span_id",
            "via_depth AS depth",
        )
        ancestors = state.table.unionByName(
            targets.dropna().distinct(), allowMissingColumns=True
        )
    return resolved


def _jump_pointers(
    unresolved: DataFrame, ancestors: DataFrame, ancestor_bytes: int
) -> DataFrame:
    ancestor_lookup = ancestors.selectExpr(
        "trace_id",
        "span_id AS via_id",
        "struct(status, top_span_id, depth, next_id) AS above",
    )
    joined = lookup_join(
        unresolved.selectExpr(*_SPAN_KEYS, "top_span_id", "depth", "next_id AS via_id"),
        ancestor_lookup,
        ["trace_id", "via_id"],
        lookup_bytes=ancestor_bytes,
    )
    return joined.selectExpr(
        *_SPAN_KEYS,
        "if(above IS NULL, 'orphaned', above.status) AS status",
        "coalesce(above.top_span_id, top_span_id) AS top_span_id",
        "depth + coalesce(above.depth + 1, 0) AS depth",
        "above.next_id AS next_id",
        "via_id",
        "above.depth AS via_depth",
    )


def agent_span_tokens(spans: DataFrame) -> DataFrame:
    """Return each agent invocation with its direct model calls' tokens and call and token totals over all descendants."""
    edge_keys = [*_SPAN_KEYS, "parent_span_id"]
    weights = (
        spans.selectExpr(*edge_keys, "0L AS calls")
        .unionByName(
            model_calls(spans).selectExpr(*edge_keys, "1L AS calls", "tokens"),
            allowMissingColumns=True,
        )
        .filter("parent_span_id IS NOT NULL")
        .groupBy(*edge_keys)
        .agg(F.max("calls").alias("calls"), zeroifnull(F.max("tokens")).alias("tokens"))
    )
    agents = (
        spans.filter(col("span_name").startswith("invoke_agent"))
        .select(*_SPAN_KEYS, "span_name")
        .distinct()
    )
    return agents.join(_aggregate_descendants(weights), _SPAN_KEYS, "left").fillna(0)


def _aggregate_descendants(weights: DataFrame) -> DataFrame:
    """Compute `own_tokens`, `calls` and `total_tokens` for every span that has children in `weights`.

    In iteration k, a span holds the sums over itself and its descendants fewer than 2**k levels down, and propagates
    them to its ancestor 2**k levels up. Each descendant therefore contributes to each of its ancestors exactly once.
    """
    state = measure(
        weights.selectExpr(
            *_SPAN_KEYS,
            "parent_span_id AS ancestor",
            "parent_span_id AS lowest",
            "struct(calls, tokens) AS weight",
            "calls",
            "tokens",
        )
    )
    partial_sums, previous_receiver_count = None, None
    while True:
        state = _propagate_to_ancestors(state)
        receivers = state.table.filter("new_calls IS NOT NULL")
        own_tokens_expr = "new_tokens" if partial_sums is None else "0L"
        contributions = receivers.selectExpr(
            *_SPAN_KEYS,
            f"{own_tokens_expr} AS own_tokens",
            "new_calls AS calls",
            "new_tokens AS total_tokens",
        )
        partial_sums = (
            contributions
            if partial_sums is None
            else partial_sums.unionByName(contributions)
        )
        only_cycles_left = (
            state.metrics["receivers"] == previous_receiver_count
            and not state.metrics["lowered"]
        )
        if only_cycles_left or not state.metrics["climbing"]:
            break
        previous_receiver_count = state.metrics["receivers"]

    sums = partial_sums.groupBy(*_SPAN_KEYS).agg(
        *[try_sum(name).alias(name) for name in partial_sums.columns[2:]]
    )
    return _with_cycle_sums(sums, state.table) if state.metrics["climbing"] else sums


def _propagate_to_ancestors(state: MaterializedTable) -> MaterializedTable:
    """Run one pointer-jumping iteration. `lowest` is the minimum ancestor id seen, which eventually identifies a cycle."""
    unresolved = state.table.filter("ancestor IS NOT NULL").select(
        *_SPAN_KEYS, "ancestor", "lowest", "weight", "calls", "tokens"
    )
    ancestor_lookup = unresolved.selectExpr(
        "trace_id",
        "span_id AS ancestor",
        "ancestor AS further",
        "lowest AS lowest_above",
    )
    joined = lookup_join(
        unresolved, ancestor_lookup, ["trace_id", "ancestor"], "inner", state.size_bytes
    )
    # Sums within a cycle double on every iteration. They are overwritten later, so overflowing to null is safe.
    contributions = unresolved.groupBy(
        "trace_id", col("ancestor").alias("span_id")
    ).agg(try_sum("calls").alias("new_calls"), try_sum("tokens").alias("new_tokens"))
    return measure(
        joined.join(contributions, _SPAN_KEYS, "full").selectExpr(
            *_SPAN_KEYS,
            "further AS ancestor",
            "least(lowest, lowest_above) AS lowest",
            "lowest_above",
            "lowest_above < lowest AS lowered",
            "weight",
            "try_add(calls, zeroifnull(new_calls)) AS calls",
            "try_add(tokens, zeroifnull(new_tokens)) AS tokens",
            "new_calls",
            "new_tokens",
        ),
        climbing=count("ancestor"),
        receivers=count("new_calls"),
        lowered=count_if("lowered"),
    )


def _with_cycle_sums(sums: DataFrame, final_state: DataFrame) -> DataFrame:
    """Assign each span in a cycle the sums over all spans that lead into the cycle, since all are its descendants."""
    cycle_keys = ["trace_id", "lowest_above"]
    totals = final_state.groupBy(*cycle_keys).agg(
        F.sum("weight.calls").alias("cycle_calls"),
        F.sum("weight.tokens").alias("cycle_tokens"),
    )
    cycle_spans = lookup_join(
        final_state.filter("new_calls IS NOT NULL").select("span_id", *cycle_keys),
        totals,
        cycle_keys,
    )
    return sums.join(cycle_spans, _SPAN_KEYS, "left").selectExpr(
        *_SPAN_KEYS,
        "own_tokens",
        "coalesce(cycle_calls, calls) AS calls",
        "coalesce(cycle_tokens, total_tokens) AS total_tokens",
    )
