"""K-means clustering of repositories by event type distribution."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.models.fitting import ModelResult, fit_concurrently
from forgepulse.operators.charts import drop_null_keys
from forgepulse.sources.scratch import materialize

# The `mix` column holds the shares of these types, in this order, then the share of all other types.
EVENT_TYPE_FEATURES = [
    "PushEvent",
    "PullRequestEvent",
    "IssuesEvent",
    "IssueCommentEvent",
    "WatchEvent",
]


def compute_event_type_shares(events: DataFrame, min_rows: int = 20) -> DataFrame:
    """Compute event type shares (`mix`) for repositories with at least `min_rows` typed events."""
    event_type = F.col("type")
    row_count = F.count("*")
    filters = [
        *(event_type == name for name in EVENT_TYPE_FEATURES),
        ~event_type.isin(EVENT_TYPE_FEATURES),
    ]
    shares = F.array(*[F.count_if(condition) / row_count for condition in filters])
    by_repo = drop_null_keys(events, "repo", "type").groupBy("repo")
    repo_stats = by_repo.agg(shares.alias("mix"), row_count.alias("rows"))
    return repo_stats.filter(F.col("rows") >= min_rows).drop("rows")


def cluster_repos(
    events: DataFrame, k: int = 4, min_rows: int = 20, n_init: int = 4
) -> ModelResult:
    """Group repositories into `k` clusters by event type shares, using the best of `n_init` runs.

    The report contains each cluster's repository count and mean event type shares.
    """
    shares = materialize(compute_event_type_shares(events, min_rows), "mixes")
    sample = shares.select("mix").distinct().orderBy("mix").limit(k + 1).collect()
    centroids = (
        [row.mix for row in sample]
        if len(sample) <= k
        else _fit_best_centroids(shares, k, n_init)
    )

    assignments = shares.withColumn("cluster", _nearest_centroid(centroids)["cluster"])
    mean = F.array(
        *[F.avg(F.col("mix")[i]) for i in range(len(EVENT_TYPE_FEATURES) + 1)]
    )
    report = assignments.groupBy("cluster").agg(
        F.count("*").alias("repos"), mean.alias("mean_mix")
    )
    return ModelResult(assignments, report)


def _fit_best_centroids(shares: DataFrame, k: int, n_init: int) -> list[list[float]]:
    points = shares.select(array_to_vector("mix").alias("features"))
    models = fit_concurrently(
        shares.sparkSession,
        lambda seed: KMeans(k=k, seed=seed, tol=1e-3).fit(points),
        range(n_init),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = [centroid.tolist() for centroid in best_model.clusterCenters()]

    # K-means can leave a cluster empty. Reseed it with the point farthest from its nearest centroid.
    while True:
        assignments = shares.select(
            "mix", _nearest_centroid(centroids).alias("nearest")
        )
        nonempty_clusters, farthest_point = assignments.agg(
            F.collect_set("nearest.cluster"),
            F.max(F.struct("nearest.distance", "mix"))["mix"],
        ).first()
        if len(nonempty_clusters) == k:
            return sorted(centroids)
        centroids = [centroids[cluster] for cluster in sorted(nonempty_clusters)] + [
            farthest_point
        ]


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    """Return the `cluster` whose centroid is closest to `mix`, and the squared `distance` to it."""
    candidates = []
    for cluster, centroid in enumerate(centroids or [[0.0]]):
        distance = sum(
            (F.col("mix")[i] - value) ** 2 for i, value in enumerate(centroid)
        )
        candidates.append(
            F.struct(distance.alias("distance"), F.lit(cluster).alias("cluster"))
        )
    return F.array_min(F.array(*candidates))
