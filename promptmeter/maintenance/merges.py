"""Insert-only merges into date-partitioned tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, first, min_by, struct

from promptmeter.scaling.joins import prefilter_if_broadcastable
from promptmeter.sources.appends import AppendTable
from promptmeter.sources.scratch import measure

ENTRY_KEY_COLUMNS = ("insert_id", "entry_time")


def find_missing_rows(
    candidates: DataFrame,
    table: AppendTable,
    key_columns: Sequence[str],
    first_by: Sequence[str] = (),
) -> DataFrame:
    """Return one candidate per key missing from `table`: the first ordered by `first_by`, or an arbitrary one if unset.

    Key comparison is null-safe. The key must determine `event_date`, because only the candidates' date partitions are
    read, and only their key columns. For a small batch, those partitions are scanned but not shuffled.
    """
    key = struct(*key_columns).alias("identity")
    row = struct(
        *[column for column in candidates.columns if column not in key_columns]
    )
    first_row = min_by(row, struct(*first_by)) if first_by else first(row)
    # Deduplicate both sides first, so a heavily duplicated key reaches the join as a single row.
    deduplicated = candidates.groupBy(key).agg(first_row.alias("row"))
    candidate_keys = measure(
        candidates.select(key, "event_date"), dates=collect_set(struct("event_date"))
    )
    target_keys = table.read_dates(
        day for (day,) in candidate_keys.metrics["dates"]
    ).select(key)
    existing_keys = prefilter_if_broadcastable(
        target_keys, candidate_keys, ["identity"]
    ).distinct()
    return deduplicated.join(existing_keys, "identity", "anti").select(
        "identity.*", "row.*"
    )
