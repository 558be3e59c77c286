"""Search analytics: top queries, search outcomes and document impressions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    posexplode,
    when,
    zeroifnull,
)

from promptmeter.catalog import UI_EVENT_METHOD
from promptmeter.functions import events, fields
from promptmeter.functions.documents import evaluate_once
from promptmeter.functions.fields import PAYLOAD
from promptmeter.functions.text import normalize_text, is_reportable, resource_id
from promptmeter.operators.routing import filter_methods
from promptmeter.operators.ui_events import user_events
from promptmeter.scaling.ranking import top_k_per_group


def top_queries_per_engine(entries: DataFrame, k: int = 8) -> DataFrame:
    """Return the `k` most frequent prompts and searches per engine, after normalizing case and whitespace."""
    query = normalize_text(
        coalesce(fields.full_prompt(), PAYLOAD.text("request.query"))
    )
    queries = entries.filter(col("method_name") != UI_EVENT_METHOD).select(
        fields.engine().alias("engine_id"),
        fields.principal().alias("principal"),
        evaluate_once(query).alias("query"),
    )
    query_counts = (
        queries.filter(is_reportable(col("query")))
        .groupBy("engine_id", "query")
        .agg(count("*").alias("entries"), count_distinct("principal").alias("users"))
    )
    top_k = top_k_per_group(query_counts, ["engine_id"], [desc("entries"), "query"], k)
    return top_k.select("engine_id", "position", "query", "entries", "users")


def search_outcomes(entries: DataFrame) -> DataFrame:
    """Count the searches per query that were displayed, returned no results, or were paginated.

    Searches are matched to their display events in a single aggregation on the shared attribution token.
    """
    is_search = col("method_name") == "Search"
    token = when(is_search, PAYLOAD.text("response.attributionToken")).when(
        events.is_event(events.SEARCH_DISPLAY), events.text("attributionToken")
    )
    result_count = zeroifnull(array_size(PAYLOAD.elements(events.path("documents"))))
    search_events = filter_methods(entries, ["Search", UI_EVENT_METHOD]).select(
        evaluate_once(token).alias("token"),
        is_search.alias("searched"),
        when(is_search, fields.user_query()).alias("query"),
        when(~is_search, result_count).alias("shown"),
        when(~is_search, events.search_offset()).alias("offset"),
    )
    searches = (
        search_events.dropna(subset="token")
        .groupBy("token")
        .agg(
            F.min("query").alias("query"),
            *[F.max(name).alias(name) for name in ("searched", "shown", "offset")],
        )
        .filter("searched")
    )
    return searches.groupBy("query").agg(
        count("*").alias("searches"),
        count("shown").alias("displayed"),
        count_if(col("shown") == 0).alias("no_results"),
        count_if(col("offset") > 0).alias("paged"),
    )


def top_documents(entries: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` documents per data store by search impressions, with distinct viewers and mean rank."""
    impressions = user_events(entries, events.SEARCH_DISPLAY).select(
        "userIamPrincipal",
        "search_offset",
        posexplode("documents").alias("index", "document"),
    )
    result_rank = zeroifnull("search_offset").cast("double") + col("index") + 1
    document_stats = (
        impressions.dropna(subset="document")
        .groupBy("document")
        .agg(
            count("*").alias("impressions"),
            count_distinct("userIamPrincipal").alias("viewers"),
            avg(result_rank).alias("mean_place"),
        )
        .withColumn("data_store", resource_id("document", "dataStores"))
    )
    top_k = top_k_per_group(
        document_stats, ["data_store"], [desc("impressions"), "document"], k
    )
    return top_k.select(
        "data_store", "position", "document", "impressions", "viewers", "mean_place"
    )
