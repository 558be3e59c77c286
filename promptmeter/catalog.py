"""Activity log naming and API method routing configuration."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

ASSISTANT = "assistant"
NOTEBOOK = "notebook"

# API methods logged by each product.
ASSISTANT_METHODS = (
    "Search",
    "Assist",
    "StreamAssist",
    "AnswerQuery",
    "CreateEngine",
    "UpdateEngine",
    "SetIamPolicy",
    "CreateAgent",
    "UpdateAgent",
    "CreateAgentRequest",
    "GenerateGroundedContent",
    "UpdateDataConnector",
    "AddContextFile",
    "UploadSessionFile",
    "WriteUserEvent",
)
NOTEBOOK_METHODS = (
    "CreateNotebook",
    "ShareNotebook",
    "BatchDeleteNotebooks",
    "GetNotebook",
    "InteractSources",
    "GenerateFreeFormStreamed",
)

CHAT_METHODS = ("StreamAssist", "Assist")
UI_EVENT_METHOD = "WriteUserEvent"

MAX_ROUTES = 1_000


class Route(NamedTuple):
    """A routed method, its product and the warehouse dataset that stores its history."""

    method_name: str
    product: str
    dataset_name: str


DEFAULT_ROUTES = tuple(
    Route(method, product, f"{product}_raw_{method.lower()}")
    for product, methods in (
        (ASSISTANT, ASSISTANT_METHODS),
        (NOTEBOOK, NOTEBOOK_METHODS),
    )
    for method in methods
)


def activity_log_name(project_id: str) -> str:
    """Return a project's activity log name. The `%2F` is a literal part of the name."""
    return f"projects/{project_id}/logs/assist.example%2Fuser_activity"


def filter_routes(routes: Sequence[Route], product: str | None) -> tuple[Route, ...]:
    """Return the routes for `product`, or all routes if it is `None`."""
    return tuple(route for route in routes if product in (None, route.product))


def load_routes(routes_df: DataFrame) -> tuple[Route, ...]:
    """Collect a routing table to the driver. Its size is capped because routes become literals in query plans."""
    rows = routes_df.select(*Route._fields).take(MAX_ROUTES + 1)
    if len(rows) > MAX_ROUTES:
        raise ValueError(f"A routing table may list at most {MAX_ROUTES} methods.")
    return tuple(Route(*row) for row in rows)


def routes_table(spark: SparkSession, routes: Sequence[Route]) -> DataFrame:
    """Convert the routes to a DataFrame."""
    schema = pa.schema([(name, pa.string()) for name in Route._fields])
    return spark.createDataFrame(
        pa.Table.from_pylist([route._asdict() for route in routes], schema)
    )
