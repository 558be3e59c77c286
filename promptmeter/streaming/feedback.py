"""Incrementally join feedback votes to the answers they rate."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, struct, when

from promptmeter.frames import union_all
from promptmeter.functions.times import utc_date
from promptmeter.operators.feedback import (
    answer_entries,
    final_vote_aggs,
    vote_entries,
    with_answers,
)
from promptmeter.sources.appends import AppendTable
from promptmeter.sources.scratch import measure
from promptmeter.sources.upserts import UpsertTable
from promptmeter.streaming.live import ROCKSDB_STATE_SETTINGS, LiveTable, load_id


@dataclass(frozen=True)
class LiveRatedAnswers(LiveTable):
    """Each rated answer with its final vote, built from a stream of parsed entries.

    A vote can reference any past answer, so answers are stored in a date-partitioned table, and state holds only the
    votes and answer timestamp per assist token. Each micro-batch reads only the partitions of the answers it rates.
    """

    settings = ROCKSDB_STATE_SETTINGS

    def prepare(self, entries_df: DataFrame) -> DataFrame:
        answers_df = answer_entries(entries_df)
        answer_times_df = answers_df.selectExpr(
            "assist_token", "struct(entry_time) AS at"
        )
        events_df = union_all([vote_entries(entries_df), answer_times_df])
        agg_df = events_df.groupBy("assist_token").agg(
            *final_vote_aggs(), F.min("at")["entry_time"].alias("entry_time")
        )
        return union_all([agg_df.filter("votes > 0"), answers_df]).withColumn(
            "event_date", utc_date("entry_time")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch = measure(
            batch_df, dates=collect_set(when(col("votes") > 0, struct("event_date")))
        )
        self._answers.append(batch.table.filter("votes IS NULL"), load_id(batch_id))
        votes_df = batch.table.filter("votes > 0").select(
            "assist_token", "feedback_type", "voted_at", "votes"
        )
        answers_df = self._answers.read_dates(
            event_date for (event_date,) in batch.metrics["dates"]
        )
        self._rated.upsert(with_answers(votes_df, answers_df), batch_id)

    def read(self) -> DataFrame:
        return self._rated.read()

    @property
    def _answers(self) -> AppendTable:
        schema = "assist_token string, entry_time timestamp, json_payload string, trace string, event_date date"
        return AppendTable(self.spark, f"{self.path}/answers", schema, ("event_date",))

    @property
    def _rated(self) -> UpsertTable:
        schema = (
            "assist_token string, feedback_type string, voted_at timestamp, votes bigint, answered boolean, "
            "principal string, engine_id string, prompt string, reply string"
        )
        return UpsertTable(self.spark, f"{self.path}/rated", schema, ("assist_token",))
