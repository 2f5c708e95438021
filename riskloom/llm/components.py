"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from riskloom.llm.staging import drops_its_steps, materialize


@drops_its_steps
def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``root``, the smallest id in its component.

    Roots themselves have no row. The number of iterations is logarithmic in a component's diameter. No step collects
    a node's adjacency list: minima use partial aggregation, and both sides of each join are materialized so that
    Spark can split the skewed partition of a high-degree node.
    """
    valid_edges = edges.toDF("a", "b").dropna().filter("a != b")
    links = materialize(
        valid_edges.select(
            greatest("a", "b").alias("node"), least("a", "b").alias("root")
        ).distinct()
    )
    while not _is_star_forest(links):
        links = _large_star(_small_star(links))
    return links


def _is_star_forest(links: DataFrame) -> bool:
    """Check that every node has exactly one root and that no root has a root of its own."""
    roles = links.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (id, as_node, as_root)"
    )
    return (
        roles.groupBy("id")
        .agg((F.sum("as_node") + F.max("as_root")).alias("n"))
        .filter("n > 1")
        .count()
        == 0
    )


def _smallest_roots(links: DataFrame) -> DataFrame:
    return materialize(links.groupBy("node").agg(F.min("root").alias("smallest")))


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    relinked_node = when(col("root") == col("smallest"), col("node")).otherwise(
        col("root")
    )
    joined = links.join(_smallest_roots(links), "node")
    return materialize(
        joined.select(
            relinked_node.alias("node"), col("smallest").alias("root")
        ).distinct()
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest neighbour."""
    joined = links.join(
        _smallest_roots(links).withColumnRenamed("node", "root"), "root", "left"
    )
    return materialize(
        joined.select("node", coalesce("smallest", "root").alias("root")).distinct()
    )
