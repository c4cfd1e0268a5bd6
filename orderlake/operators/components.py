"""Connected components by graph contraction, in a logarithmic number of iterations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.joins import splittable_join
from orderlake.sources.scratch import Scratch, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node that has an edge to a different node.

    ``edges`` holds 64-bit ids in columns ``a`` and ``b``. A component's id is one of its node ids.

    Each step contracts every node into its neighbour with the smallest hash (Bögeholz, Brand and
    Todor, "In-database connected component analysis", 2020), until no edges remain. A step is one
    aggregation and two joins, so no task has to hold an entire component in memory.
    """
    with Scratch(edges.sparkSession) as scratch:
        contractions = []
        edges = scratch.keep(_normalize_edges(edges))
        while not edges.isEmpty():
            contractions.append(
                scratch.keep(_select_representatives(edges, step=len(contractions)))
            )
            edges = scratch.keep(_normalize_edges(_merged(edges, contractions[-1])))

        labels = (contractions.pop() if contractions else edges).toDF(
            "node", "component"
        )
        for representatives in reversed(contractions):
            label_lookup = labels.withColumnRenamed("node", "leader")
            labels = splittable_join(
                representatives, label_lookup, "leader", "left"
            ).select("node", F.coalesce("component", "leader").alias("component"))
        return materialize(labels)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _select_representatives(edges: DataFrame, step: int) -> DataFrame:
    """Map each node to the minimum of itself and its neighbours under this step's ordering.

    The first step orders by id, which resolves any component whose nodes are all adjacent to its
    smallest. On odd steps a node cannot select itself, which contracts any other star to one edge.
    """
    sort_key = f"xxhash64(near, {step})" if step else "near"
    pair_structs = "struct(a, b), struct(b AS a, a AS b)"
    if step % 2 == 0:
        pair_structs += ", struct(a, a AS b), struct(b AS a, b)"
    candidates = edges.selectExpr(f"inline(array({pair_structs})) AS (node, near)")
    return candidates.groupBy("node").agg(F.expr(f"min_by(near, {sort_key}) AS leader"))


def _merged(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    for endpoint in "ab":
        joined = splittable_join(
            edges, representatives.withColumnRenamed("node", endpoint), endpoint
        )
        edges = joined.drop(endpoint).withColumnRenamed("leader", endpoint)
    return edges
