"""Predict answer dislikes and group feedback comments by theme."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.feature import HashingTF, StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    desc,
    expr,
    floor,
    length,
    lit,
    log2,
    max_by,
    md5,
    posexplode,
    sort_array,
    struct,
    trim,
)

from promptmeter.functions import fields
from promptmeter.functions.events import DISLIKE
from promptmeter.functions.text import extract_words
from promptmeter.learning.fitting import with_probability
from promptmeter.operators.feedback import (
    dislikes,
    latest_calls_per_trace,
    final_votes,
    earliest_answers,
)
from promptmeter.scaling.joins import lookup_join
from promptmeter.scaling.ranking import top_k_per_group
from promptmeter.sources.scratch import materialize

OTHER_THEME = "(other)"

_FEATURE_HASH_BUCKETS = 2**14
_MAX_PHRASE_WORDS = 5


def predict_dislikes(
    entries: DataFrame, calls: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return the dislike probability and final vote, if any, for each answer at or after `cutoff`.

    Trains a logistic regression on rated answers before the cutoff. Features are the full reply's words and length,
    the engine, the method, and the model and output token count of the trace's last call. Votes on scored answers
    are never used for training.
    """
    answer_features = array_union(
        extract_words(coalesce(fields.reply(), lit(""))),
        _categorical_features(
            engine=fields.engine(),
            method=col("method_name"),
            length=_log2_bucket(length(fields.reply())),
        ),
    )
    held_out = (col("entry_time") >= cutoff).alias("held_out")
    answers = earliest_answers(
        entries,
        fields.trace_id().alias("trace_id"),
        held_out,
        answer_features.alias("traits"),
    )
    votes = final_votes(entries).select(
        "assist_token", (col("feedback_type") == DISLIKE).alias("disliked")
    )
    with_votes = lookup_join(answers.dropna(subset="held_out"), votes, ["assist_token"])
    with_calls = lookup_join(
        with_votes,
        latest_calls_per_trace(calls, "model", "output_tokens"),
        ["trace_id"],
    )
    all_features = concat(
        "traits",
        _categorical_features(
            model=col("model"), output=_log2_bucket(col("output_tokens"))
        ),
    )
    hashing_tf = HashingTF(
        inputCol="traits",
        outputCol="features",
        numFeatures=_FEATURE_HASH_BUCKETS,
        binary=True,
    )
    features_df = hashing_tf.transform(with_calls.withColumn("traits", all_features))
    predictions = with_probability(
        features_df.filter("held_out"),
        features_df.filter("NOT held_out AND disliked IS NOT NULL"),
        "disliked",
        "dislike_probability",
        regParam=0.02,
        standardization=False,
        maxIter=25,
    )
    return predictions.select("assist_token", "dislike_probability", "disliked")


def _categorical_features(**values: Column) -> Column:
    return array(
        *[concat_ws("=", lit(f"#{name}"), value) for name, value in values.items()]
    )


def _log2_bucket(size: Column) -> Column:
    return floor(log2(size))


def dislike_comment_themes(entries: DataFrame, examples: int = 3) -> DataFrame:
    """Return total and distinct dislike comment counts, plus the most frequent comments, per engine and theme.

    A comment's theme is the phrase it shares with the most other distinct comments, so no manual labeling is needed.
    Comments with no shared phrase get the theme "(other)". Identical comments on the same answer are deduplicated.
    """
    comments = (
        dislikes(entries)
        .filter(trim("comment") != "")
        .select("engine_id", "assist_token", "comment")
    )
    comment_counts = (
        comments.distinct()
        .groupBy("engine_id", "comment")
        .agg(count("*").alias("comments"))
    )
    # Key each comment by its hash to avoid copying long text for every phrase it contains.
    hashed_df = materialize(comment_counts.withColumn("wording", md5("comment")))
    themes = _assign_themes(hashed_df.select("wording", "comment").distinct())
    with_themes = lookup_join(hashed_df, themes, ["wording"]).fillna(
        {"theme": OTHER_THEME}
    )

    # Combine totals and examples in a single aggregation, which treats a null engine as a regular group.
    group_cols = ["engine_id", "theme"]
    top_comments = top_k_per_group(
        with_themes, group_cols, [desc("comments"), "comment"], examples
    )
    combined_df = with_themes.select(*group_cols, "comments").unionByName(
        top_comments.select(
            *group_cols, struct("position", "comment").alias("example")
        ),
        allowMissingColumns=True,
    )
    return combined_df.groupBy(*group_cols).agg(
        F.sum("comments").alias("comments"),
        count("comments").alias("wordings"),
        sort_array(collect_list("example"))["comment"].alias("examples"),
    )


def _assign_themes(comments: DataFrame) -> DataFrame:
    """Assign a `theme` to each `wording` that shares an n-gram with another, ignoring n-grams ending in a stop word."""
    stop_words = StopWordsRemover.loadDefaultStopWords("english")
    tokenized_df = comments.select("wording", extract_words("comment").alias("words"))
    exploded_df = tokenized_df.select(
        "*", posexplode("words").alias("end", "last_word")
    )
    ngrams = materialize(
        exploded_df.filter(~col("last_word").isin(stop_words))
        .withColumn(
            "length", expr(f"explode(sequence(1, least(end + 1, {_MAX_PHRASE_WORDS})))")
        )
        .selectExpr(
            "wording",
            "length",
            "end",
            "array_join(slice(words, end + 2 - length, length), ' ') AS phrase",
        )
    )
    shared_ngrams = (
        ngrams.groupBy("phrase")
        .agg(count_distinct("wording").alias("spread"))
        .filter("spread > 1")
    )
    # Prefer multi-word phrases as more informative, then highest document frequency, then longest, then earliest.
    rank_key = expr("struct(length > 1, spread, length, -end)")
    candidates = lookup_join(ngrams, shared_ngrams, ["phrase"], "inner")
    return candidates.groupBy("wording").agg(max_by("phrase", rank_key).alias("theme"))
