"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.operators.skew import join_lookup
from forgepulse.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected `edges` with a representative node as its `component`.

    Each iteration reorders the nodes, higher degree first and otherwise at random, and merges each
    node into the first among itself and its neighbours. A hub's neighbours are contracted in one
    iteration, and even a long chain needs only a logarithmic number of iterations. Each iteration
    is materialized to scratch space, so losing an executor recomputes at most one.
    """
    empty_labels = edges.limit(0).toDF("node", "component")
    edges = _normalize_edges(edges.toDF("a", "b"))
    merge_history = []
    while not edges.isEmpty():
        merges = materialize(_choose_merges(edges, seed=len(merge_history)), "merges")
        merge_history.append(merges)
        for endpoint in ("a", "b"):
            edges = join_lookup(edges, merges.toDF(endpoint, "merged"), [endpoint])
            edges = edges.withColumn(endpoint, F.col("merged")).drop("merged")
        edges = _normalize_edges(edges)

    labels = merge_history.pop() if merge_history else empty_labels
    for merges in reversed(merge_history):
        joined = join_lookup(
            merges, labels.toDF("component", "later"), ["component"], "left"
        )
        labels = joined.select(
            "node", F.coalesce("later", "component").alias("component")
        )
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(ordered.filter(F.col("a") != F.col("b")).distinct(), "links")


def _choose_merges(edges: DataFrame, seed: int) -> DataFrame:
    directed_edges = edges.select(
        F.inline(F.array(_edge_struct("a", "b"), _edge_struct("b", "a")))
    )
    sort_key = F.struct(
        -F.floor(F.log2(F.count("*"))), F.xxhash64(F.lit(seed), "other"), "other"
    )
    priorities = directed_edges.groupBy("other").agg(sort_key.alias("place"))
    candidates = (
        join_lookup(directed_edges, priorities, ["other"])
        .select("node", "place")
        .union(priorities)
    )
    return candidates.groupBy("node").agg(F.min("place")["other"].alias("component"))


def _edge_struct(src_col: str, dst_col: str) -> Column:
    return F.struct(F.col(src_col).alias("node"), F.col(dst_col).alias("other"))


def group_repos_by_shared_value(df: DataFrame, value_col: str) -> DataFrame:
    """Group the repositories that share a value of `value_col`, directly or transitively.

    Returns `repo`, `component` and `owned`. Each distinct value is assigned to one representative
    repository, so `owned` sums to a component's number of distinct values. A value's repositories
    are connected only to that representative, so the edge count is linear in their number.
    """
    df = df.filter(F.col("repo").isNotNull()).select("repo", value_col)
    non_null = df.filter(F.col(value_col).isNotNull())
    # Values unique to one repository create no edges, so only their count is kept.
    shared_value = F.when(F.min("repo") != F.max("repo"), F.col(value_col))
    values = non_null.groupBy(value_col).agg(
        F.min("repo").alias("owner"), shared_value.alias("shared")
    )
    values = materialize(
        values.groupBy("owner", F.col("shared").alias(value_col)).count(), "owners"
    )

    edges = non_null.join(
        values.filter(F.col(value_col).isNotNull()), value_col
    ).select("repo", "owner")
    components = connected_components(edges).toDF("repo", "component")
    owned_counts = values.groupBy(F.col("owner").alias("repo")).agg(
        F.sum("count").alias("owned")
    )
    return (
        df.select("repo")
        .distinct()
        .join(components, "repo", "left")
        .join(owned_counts, "repo", "left")
        .select(
            "repo",
            F.coalesce("component", "repo").alias("component"),
            F.zeroifnull("owned").alias("owned"),
        )
    )
