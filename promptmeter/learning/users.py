"""User segmentation, lapse (churn) prediction and agent recommendations."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, datediff, desc, lit, when

from promptmeter.catalog import CHAT_METHODS, NOTEBOOK, UI_EVENT_METHOD
from promptmeter.frames import union_all
from promptmeter.functions import fields
from promptmeter.learning.fitting import with_cluster, with_probability
from promptmeter.operators.audience import user_actions
from promptmeter.scaling.joins import lookup_join
from promptmeter.scaling.ordered import with_window_columns
from promptmeter.scaling.ranking import top_k_per_group
from promptmeter.sources.scratch import materialize

_ACTIVITY_KINDS = ("chat", "search", "ui", "notebook", "other")

# Days since last activity, exponentially decayed active days (3- and 14-day half-lives), and decayed entry count.
_ACTIVITY_FEATURE_EXPRS = (
    "min(age)",
    "sum(pow(0.5, age / 3))",
    "sum(pow(0.5, age / 14))",
    "sum(pow(0.5, age / 14) * count)",
)

# Additive smoothing for visitor counts, so one visitor shared by two rarely viewed agents is not a strong signal.
_PRIOR_VISITORS = 5


def segment_users(routed: DataFrame, num_segments: int = 5) -> DataFrame:
    """Cluster principals with k-means on their shares of chat, search, UI, notebook and other entries."""
    method = col("method_name")
    kind = (
        when(method.isin(*CHAT_METHODS), "chat")
        .when(method.isin("Search", "AnswerQuery"), "search")
        .when(method == UI_EVENT_METHOD, "ui")
        .when(col("product") == NOTEBOOK, "notebook")
        .otherwise("other")
    )
    actions = routed.select(
        fields.principal().alias("principal"), kind.alias("kind")
    ).dropna(subset="principal")
    shares = materialize(
        actions.groupBy("principal").agg(
            *[
                F.expr(f"count_if(kind = '{name}') / count(*) AS {name}_share")
                for name in _ACTIVITY_KINDS
            ]
        )
    )
    user_features = shares.withColumn(
        "features", array_to_vector(array(*shares.columns[1:]))
    )
    return with_cluster(user_features, "segment", num_segments, tol=2e-3).drop(
        "features"
    )


def predict_user_lapse(
    routed: DataFrame, cutoff: datetime, horizon: timedelta = timedelta(days=14)
) -> DataFrame:
    """Return each user's probability of no activity within `horizon` of `cutoff`, along with the actual outcome.

    Only users seen before `cutoff`, a UTC midnight, are scored. The model is trained on a snapshot from one horizon
    earlier, so all training labels are known by the cutoff.
    """
    active_days = materialize(
        user_actions(routed).groupBy("principal", "event_date").count()
    )
    cutoff_date = cutoff.astimezone(UTC).date()
    training = _build_lapse_features(active_days, cutoff_date - horizon, horizon)
    scored = with_probability(
        _build_lapse_features(active_days, cutoff_date, horizon),
        training,
        "lapsed",
        "lapse_probability",
        regParam=0.05,
    )
    return scored.select("principal", "lapse_probability", "lapsed")


def _build_lapse_features(
    active_days: DataFrame, cutoff_date: date, horizon: timedelta
) -> DataFrame:
    """Build `features` from activity before `cutoff_date` and the `lapsed` label from the `horizon` starting on it."""
    observed_days = active_days.filter(col("event_date") < cutoff_date + horizon)
    with_age = observed_days.withColumn("age", datediff(lit(cutoff_date), "event_date"))
    users = with_age.groupBy("principal").agg(
        array(
            *[
                F.expr(f"log1p({expr} FILTER (WHERE age > 0))")
                for expr in _ACTIVITY_FEATURE_EXPRS
            ]
        ).alias("habits"),
        (F.max("age") > 0).alias("known"),
        (F.min("age") > 0).alias("lapsed"),
    )
    return users.filter("known").select(
        "principal", array_to_vector(col("habits")).alias("features"), "lapsed"
    )


def recommend_agents(views: DataFrame, cutoff: datetime, k: int = 5) -> DataFrame:
    """Recommend the top `k` unseen agents to each user, based on all users' views before `cutoff`.

    Scoring uses user clusters (`circle`) instead of agent pairs, which keeps table sizes linear in the visits. Users
    are clustered by their highest-affinity agent, and each cluster ranks the agents its members visited. Every visit
    adds to the user's affinity (`pull`) for two clusters: the agent's own, and the other cluster that visits it most.
    A candidate's score is the maximum over clusters of affinity times the candidate's visitors in that cluster. Ties
    and candidates outside those rankings are ordered by global popularity.

    A user who has seen n agents needs only the top n + k entries of each ranking, so the result is the exact top `k`.
    """
    history = (
        views.filter(col("timestamp") < cutoff)
        .selectExpr("userIamPrincipal AS principal", "agent_id")
        .dropna()
    )
    view_counts = materialize(
        history.groupBy("principal", "agent_id").agg(count("*").alias("views"))
    )
    agents = view_counts.groupBy("agent_id").agg(count("*").alias("visitors"))
    # Decimal sums are order-independent, which keeps tie-breaking deterministic.
    affinity = F.expr(
        f"CAST(views / (visitors + {_PRIOR_VISITORS}) AS DECIMAL(28, 12))"
    )
    visits = materialize(
        lookup_join(view_counts, agents, ["agent_id"]).withColumn("pull", affinity)
    )
    user_clusters = visits.groupBy("principal").agg(
        F.expr("max(struct(pull, agent_id)).agent_id AS circle"),
        count("*").alias("seen"),
    )
    rankings = _rank_agents_by_cluster(
        lookup_join(visits, user_clusters, ["principal"], "inner"), agents
    )

    by_agent = rankings.dropna(subset="circle").groupBy(
        "agent_id", F.expr("circle = agent_id AS own")
    )
    top_clusters = by_agent.agg(F.expr("max(struct(fans, size, circle)) AS home"))
    grouped = lookup_join(visits, top_clusters, ["agent_id"], "inner").groupBy(
        "principal", "home.circle", "home.size"
    )
    seen_counts = user_clusters.drop("circle")
    # Every user also gets candidates from the null cluster, which holds the global popularity ranking.
    affinities = union_all(
        [
            lookup_join(
                grouped.agg(F.sum("pull").alias("pull")),
                seen_counts,
                ["principal"],
                "inner",
            ),
            seen_counts,
        ]
    )
    candidate_ranks = affinities.selectExpr(
        "principal",
        "pull",
        "struct(circle) AS list",
        f"explode(sequence(1, least(size, seen + {k}))) AS place",
    )
    rank_lookup = rankings.selectExpr(
        "struct(circle) AS list", "place", "agent_id", "fans", "visitors"
    )
    candidates = (
        lookup_join(candidate_ranks, rank_lookup, ["list", "place"], "inner")
        .groupBy("principal", "agent_id")
        .agg(
            F.expr("max(double(pull) * fans) AS score"),
            F.max("visitors").alias("visitors"),
        )
        .join(view_counts, ["principal", "agent_id"], "anti")
    )
    top_k = top_k_per_group(
        candidates, ["principal"], [desc("score"), desc("visitors"), "agent_id"], k
    )
    return top_k.select("principal", "position", "agent_id")


def _rank_agents_by_cluster(visits: DataFrame, agents: DataFrame) -> DataFrame:
    """Rank each cluster's agents by visitor count (`fans`), adding the rank (`place`) and agent count (`size`)."""
    cluster_counts = visits.groupBy("circle", "agent_id", "visitors").agg(
        count("*").alias("fans")
    )
    entries = union_all([cluster_counts, agents]).selectExpr(
        "*", "-fans AS closest_first", "-visitors AS popular_first", "1 AS places"
    )
    order = ["closest_first", "popular_first", "agent_id"]
    return with_window_columns(
        entries,
        ["circle"],
        order,
        running={"place": "places"},
        overall={"size": "places"},
    )
