"""Flatten payloads into the activity, notebook and archive views.

The three views share their column groups and differ only in the JSON paths they read, defined by a `ViewProfile`.
All transformations are projections, so they preserve every row, need no shuffle and support streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from promptmeter.functions.documents import (
    JsonDocument,
    ExactPath,
    LowercasePath,
    isolate_codegen,
)
from promptmeter.functions.fields import PAYLOAD, principal
from promptmeter.operators.routing import parse_entries
from promptmeter.sources.archive import ARCHIVED_PAYLOAD

_BODY_COLUMNS = ("request", "response")
_METADATA_COLUMNS = (
    "serviceLabel",
    "methodName",
    "userIamPrincipal",
    "serviceTextReply",
    "serviceName",
)
_ID_COLLECTIONS = {
    "session_id": "sessions",
    "answer_id": "assistAnswers",
    "engine_id": "engines",
}


@dataclass(frozen=True)
class ViewProfile:
    """Mapping from a view's extracted columns, in output order, to their candidate JSON paths."""

    paths: Mapping[str, tuple[str, ...]]
    payload: JsonDocument = PAYLOAD

    def in_any_case(self) -> ViewProfile:
        """Return a copy of this profile whose paths match both camelCase and lowercase keys."""
        any_case_paths = {
            column: tuple(dict.fromkeys(map(str, paths)))
            for column, paths in self.paths.items()
        }
        return replace(self, paths=any_case_paths)


# Column-to-payload-path mappings for the three views.
ACTIVITY_PROFILE = ViewProfile(
    {
        "serviceLabel": ("logMetadata.serviceLabel",),
        "methodName": ("logMetadata.methodName",),
        "userIamPrincipal": ("userIamPrincipal",),
        "userQuery": (
            "request.query.parts[0].text",
            "request.query",
            ExactPath("request.userEvent.eventType"),
        ),
        "serviceTextReply": ("serviceTextReply",),
        "serviceAttributionToken": (
            LowercasePath("response.assistToken"),
            LowercasePath("response.attributionToken"),
            ExactPath("response.assistToken"),
        ),
        "serviceName": ("logMetadata.serviceName",),
        "session_id": (
            "response.answer.name",
            ExactPath("request.userEvent.feedback.conversationInfo.session"),
        ),
        "answer_id": ("response.answer.name",),
        "engine_id": (
            "request.name",
            "request.parent",
            ExactPath("logMetadata.name"),
            "response.name",
        ),
    }
)
NOTEBOOK_PROFILE = ViewProfile(
    {
        "serviceLabel": (LowercasePath("logMetadata.serviceLabel"),),
        "methodName": (LowercasePath("logMetadata.methodName"),),
        "userIamPrincipal": (LowercasePath("userIamPrincipal"),),
        "userQuery": (LowercasePath("request.userQuery"),),
        "serviceTextReply": (LowercasePath("serviceTextReply"),),
        "serviceAttributionToken": (),
        "serviceName": (LowercasePath("logMetadata.serviceName"),),
    }
)
ARCHIVE_PROFILE = ViewProfile(
    {
        "serviceLabel": (ExactPath("logMetadata.serviceLabel"),),
        "methodName": (ExactPath("logMetadata.methodName"),),
        "userIamPrincipal": (ExactPath("userIamPrincipal"),),
        "userQuery": ("request.query.parts[0].text", "request.query"),
        "serviceTextReply": (ExactPath("serviceTextReply"),),
        "serviceAttributionToken": (
            ExactPath("response.assistToken"),
            ExactPath("response.attributionToken"),
        ),
        "serviceName": (ExactPath("logMetadata.serviceName"),),
        "session_id": ("response.answer.name",),
        "answer_id": ("response.answer.name",),
        "engine_id": ("request.name", ExactPath("request.servingConfig")),
    },
    ARCHIVED_PAYLOAD,
)


def view_columns(
    profile: ViewProfile, subset: Collection[str] | None = None
) -> dict[str, Column]:
    """Return a view's payload column expressions in output order, optionally limited to `subset`."""

    def extract(name: str) -> Column:
        if name in _BODY_COLUMNS:
            return profile.payload.json(name)
        if name in _ID_COLLECTIONS:
            return isolate_codegen(
                profile.payload.resource_id(_ID_COLLECTIONS[name], *profile.paths[name])
            )
        return isolate_codegen(profile.payload.text(*profile.paths[name]))

    return {
        name: extract(name)
        for name in (*_BODY_COLUMNS, *profile.paths)
        if subset is None or name in subset
    }


def with_bodies(entries: DataFrame, profile: ViewProfile) -> DataFrame:
    """Add the full `request` and `response` as JSON strings for downstream JSON path queries."""
    return entries.withColumns(view_columns(profile, _BODY_COLUMNS))


def with_metadata(entries: DataFrame, profile: ViewProfile) -> DataFrame:
    """Add the service label, service name, method, principal and reply columns."""
    return entries.withColumns(view_columns(profile, _METADATA_COLUMNS))


def with_user_query(entries: DataFrame, profile: ViewProfile) -> DataFrame:
    """Add `userQuery`."""
    return entries.withColumns(view_columns(profile, ["userQuery"]))


def with_attribution_token(entries: DataFrame, profile: ViewProfile) -> DataFrame:
    """Add `serviceAttributionToken`, the key that UI events use to reference an answer or a search."""
    return entries.withColumns(view_columns(profile, ["serviceAttributionToken"]))


def with_resource_ids(entries: DataFrame, profile: ViewProfile) -> DataFrame:
    """Add `session_id`, `answer_id` and `engine_id` where the profile defines them."""
    return entries.withColumns(view_columns(profile, _ID_COLLECTIONS))


def flatten(
    entries: DataFrame,
    profile: ViewProfile,
    any_case: bool = False,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Project each entry to `request`, `response`, the profile columns, `timestamp` and the input columns in `keep`."""
    if any_case:
        profile = profile.in_any_case()
    for add_columns in (
        with_bodies,
        with_metadata,
        with_user_query,
        with_attribution_token,
        with_resource_ids,
    ):
        entries = add_columns(entries, profile)
    return entries.select(
        *_BODY_COLUMNS, *profile.paths, col("entry_time").alias("timestamp"), *keep
    )


def view_schema(profile: ViewProfile) -> str:
    """Return the DDL schema of the `flatten` output, for tables that store it."""
    return ", ".join(
        [
            *[f"{column} string" for column in (*_BODY_COLUMNS, *profile.paths)],
            "timestamp timestamp",
        ]
    )


def activity_logs(entries: DataFrame, any_case: bool = False) -> DataFrame:
    """Flatten assistant entries into 13 columns.

    Set `any_case` for the live log, whose keys may be camelCase or lowercase.
    """
    return flatten(entries, ACTIVITY_PROFILE, any_case)


def notebook_logs(entries: DataFrame, any_case: bool = False) -> DataFrame:
    """Flatten notebook entries into 10 columns. Without `any_case`, only the warehouse's lowercase keys are read."""
    return flatten(entries, NOTEBOOK_PROFILE, any_case)


def archive_logs(lines: DataFrame, any_case: bool = False) -> DataFrame:
    """Flatten valid archive lines into 13 columns. Without `any_case`, only the archive's camelCase keys are read."""
    return flatten(lines, ARCHIVE_PROFILE, any_case)


def archive_listing(archived_entries: DataFrame) -> DataFrame:
    """Return the rows of `read_hourly_archive` with the method and principal extracted from each payload."""
    return parse_entries(archived_entries).select(
        "event_date",
        "event_hour",
        "insert_id",
        "entry_time",
        "trace",
        col("method_name").alias("method"),
        principal().alias("principal"),
        "json_payload",
    )


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Create or replace the temporary view `name` from `df` and return the registered view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
