"""Spark SQL definitions of the activity, notebook and token usage views.

A view created from a DataFrame keeps the file listing from when it was created. A SQL view is re-resolved on every
query, so each load is visible as soon as it is written. The views reuse the operators' column expressions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column

from promptmeter.catalog import ASSISTANT, NOTEBOOK
from promptmeter.functions import fields
from promptmeter.functions.documents import json_parsing_sql
from promptmeter.operators import attribution
from promptmeter.operators.views import (
    ACTIVITY_PROFILE,
    NOTEBOOK_PROFILE,
    ViewProfile,
    view_columns,
)


def activity_sql(routed_table: str) -> str:
    """Build the SQL for the activity view over `routed_table`."""
    agent_columns = {
        "home_engine_id": fields.home_engine(),
        "agent_name": fields.agent_name(),
    }
    return f"""
        WITH assistant AS (SELECT * FROM {routed_table} WHERE product = '{ASSISTANT}'),
        creations AS (SELECT * FROM assistant WHERE method = 'createagent'),
        names AS (SELECT DISTINCT {_select_list(agent_columns)} FROM {_parse_json_sql("creations")}),
        flat AS ({_flatten_sql("assistant", ACTIVITY_PROFILE)})
        SELECT flat.*, coalesce(agent_name, engine_id) AS agent_display_name
        FROM flat LEFT JOIN names ON engine_id = home_engine_id"""


def notebook_sql(routed_table: str) -> str:
    """Build the SQL for the notebook view over `routed_table`."""
    return _flatten_sql(
        f"(SELECT * FROM {routed_table} WHERE product = '{NOTEBOOK}')", NOTEBOOK_PROFILE
    )


def token_usage_sql(routed_table: str, spans_table: str) -> str:
    """Build the SQL for the token usage view over `routed_table` and `spans_table`.

    Spark's skew join optimization only splits a hot trace if both sides are shuffled for that join, hence the
    REBALANCE hint on `owners`.
    """
    methods = ", ".join(f"'{method.lower()}'" for method in attribution.OWNER_METHODS)
    owner_columns = {
        "trace_id": fields.trace_id(),
        "user_principal": fields.principal(),
        "query_text": fields.full_prompt(),
    }
    return f"""
        WITH chats AS (SELECT * FROM {routed_table} WHERE product = '{ASSISTANT}' AND method IN ({methods})),
        candidates AS (SELECT entry_time, {_select_list(owner_columns)} FROM {_parse_json_sql("chats")}),
        owners AS (
            SELECT /*+ REBALANCE */ trace_id,
                min(struct(query_text IS NULL, entry_time, user_principal, query_text)) AS owner
            FROM candidates WHERE user_principal IS NOT NULL GROUP BY trace_id),
        named AS (SELECT * FROM {spans_table} WHERE {attribution.MODEL_CALL_NAME_FILTER}),
        calls AS (
            SELECT trace_id, start_time, {_select_list(attribution.call_columns())}
            FROM {_parse_json_sql("named", "json_attributes", attribution.ATTRIBUTES.column)}
            WHERE {_column_to_sql(attribution.has_input_tokens())})
        SELECT {", ".join(attribution.USAGE_COLUMNS)}
        FROM calls LEFT JOIN (SELECT trace_id, owner.user_principal, owner.query_text FROM owners) USING (trace_id)"""


def _flatten_sql(table: str, profile: ViewProfile) -> str:
    columns = _select_list(view_columns(profile.in_any_case()))
    return f"SELECT {columns}, entry_time AS timestamp FROM {_parse_json_sql(table)}"


def _parse_json_sql(
    table: str, source: str = "json_payload", target: str = fields.PAYLOAD.column
) -> str:
    parsed, validated = json_parsing_sql(source, "unchecked")
    return f"(SELECT *, explode(array({validated})) AS {target} FROM (SELECT *, {parsed} AS unchecked FROM {table}))"


def _select_list(columns: Mapping[str, Column]) -> str:
    return ", ".join(
        f"{_column_to_sql(column)} AS {name}" for name, column in columns.items()
    )


def _column_to_sql(column: Column) -> str:
    """Extract the SQL from a column's string representation. Only valid for columns built from plain function calls."""
    return str(column).removeprefix("Column<'").removesuffix("'>")
