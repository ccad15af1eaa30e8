"""Connected components for distributed graphs and for in-memory graphs within a task."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.joins import join_aggregate
from shoplake.scratch import checkpointed


def component_roots(edges: DataFrame) -> DataFrame:
    """Return one edge from each non-root node to the smallest node in its connected component.

    Each input edge must point from a ``node`` to a smaller ``root``.

    Based on Kiveris et al., "Connected components in MapReduce and beyond" (2014): alternate
    large-star and small-star steps until the graph is a star forest. Neighbourhoods are aggregated
    rather than collected into lists, so a component can contain any fraction of the nodes.
    """
    edges = checkpointed(edges.select("node", "root").distinct())
    while not _is_star_forest(edges):
        min_roots = edges.groupBy(F.col("node").alias("root")).agg(
            F.min("root").alias("lowest")
        )
        relinked = join_aggregate(edges, min_roots, "root", "left")
        relinked = relinked.select("node", F.coalesce("lowest", "root").alias("root"))
        min_roots = relinked.groupBy("node").agg(F.min("root").alias("lowest"))
        joined = join_aggregate(relinked, min_roots, "node").filter(
            F.col("root") != F.col("lowest")
        )
        edges = checkpointed(
            min_roots.union(joined.select("root", "lowest"))
            .toDF("node", "root")
            .distinct()
        )
    return edges


def local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in the connected component of each node in ``range(num_nodes)``."""
    roots = np.arange(num_nodes)
    while (roots_differ := roots[left] != roots[right]).any():
        endpoint_roots = roots[left[roots_differ]], roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        roots = roots[roots]
    return roots


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("has_root", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        (F.count("*") * F.max("has_root")).alias("degree")
    )
    return degrees.filter(F.col("degree") > 1).count() == 0
