"""Group series that duplicate or extend one another, using connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskvane.functions.statistics import has_variation
from riskvane.operators.joins import lookup_join
from riskvane.storage.scratch import materialize


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add a `least` column with the minimum id among each `node` and its neighbours."""
    min_ids = edges.groupBy("node").agg(
        F.least("node", F.min("neighbour")).alias("least")
    )
    return lookup_join(edges, min_ids, ["node"])


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("neighbour", "node"))


def _large_star(edges: DataFrame) -> DataFrame:
    star_edges = _with_min_neighbour(_symmetrize_edges(edges)).filter(
        "neighbour > node"
    )
    return star_edges.selectExpr("neighbour AS node", "least AS neighbour")


def _small_star(edges: DataFrame) -> DataFrame:
    star_edges = _with_min_neighbour(edges).selectExpr(
        "explode(array(node, neighbour)) AS node", "least AS neighbour"
    )
    return star_edges.filter("node != neighbour").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower-id neighbour has degree one."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("neighbour").alias("least"))
    )
    return degrees.filter("least < node AND degree > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with its component's minimum id as `group_id`. Edges must have `node` > `neighbour`.

    Alternates large-star and small-star steps (Kiveris et al., 2014). The edge count never grows, and
    even a long chain converges in a logarithmic number of iterations.
    """
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    roots = edges.select("neighbour").distinct().select("neighbour", "neighbour")
    return edges.union(roots).toDF("node", "group_id")


def find_mirror_series_groups(monthly_means: DataFrame) -> DataFrame:
    """Group series that share a complete, non-constant calendar year of values, directly or transitively.

    Matching series link to their minimum id rather than pairwise, which keeps the edge count linear.
    """
    monthly_values = F.array(
        *(
            F.max(F.when(F.col("season") == n, F.col("current_value")))
            for n in range(1, 13)
        )
    )
    series_years = materialize(
        monthly_means.withColumns({"year": F.year("month"), "season": F.month("month")})
        .repartition("indicator_id")
        .groupBy("indicator_id", "year")
        .agg(
            F.when(
                (F.count("*") == 12) & has_variation("current_value"), monthly_values
            ).alias("values")
        )
        .filter("values IS NOT NULL")
    )
    duplicate_years = (
        series_years.groupBy("year", "values")
        .agg(F.min("indicator_id").alias("first_id"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    edges = (
        lookup_join(series_years, duplicate_years, ["year", "values"])
        .filter("indicator_id != first_id")
        .selectExpr("indicator_id AS node", "first_id AS neighbour")
    )
    components = connected_components(edges)
    group_sizes = components.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return lookup_join(components, group_sizes, ["group_id"]).selectExpr(
        "node AS indicator_id", "group_id", "group_size"
    )
