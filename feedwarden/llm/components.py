"""Connected components using alternating large-star/small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwarden.operators.joins import lookup_join
from feedwarden.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (`a`, `b`), map each `node` to its `root`, the smallest node in its component.

    Roots have no row of their own. Each step uses partial aggregation and joins that split hot
    keys, so no task has to hold all the edges of one node.
    """
    directed = edges.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    links = materialize(directed.filter(F.col("node") != F.col("root")).distinct())
    while not _is_forest_of_stars(links):
        links = materialize(_small_star(materialize(_large_star(links))).distinct())
    return links


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    joined = lookup_join(edges, min_neighbours, ["root"], "left")
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = lookup_join(edges, _find_min_neighbours(edges), ["node"])
    return joined.select(node.alias("node"), F.col("least").alias("root"))


def _is_forest_of_stars(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (end, is_upper)")
    degrees = endpoints.groupBy("end").agg(
        F.bool_or("is_upper").alias("is_upper"), F.count("*").alias("n")
    )
    return degrees.filter("is_upper AND n > 1").count() == 0
