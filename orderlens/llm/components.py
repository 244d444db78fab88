"""Distributed connected components using hooking and contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from orderlens.session import materialize

BROADCAST_LIMIT_ROWS = 250_000


class Lookup:
    """A checkpointed lookup table and its row count, for skewed joins. Expects a few fixed-width columns."""

    def __init__(self, rows: DataFrame):
        self.rows = materialize(rows)
        self.size = self.rows.count()

    def side(self) -> DataFrame:
        """Return the rows with a broadcast hint if small, else a sort-merge hint so Spark can split skewed partitions."""
        return self.rows.hint(
            "broadcast" if self.size <= BROADCAST_LIMIT_ROWS else "merge"
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (``node``, ``root``) for every non-root node, where ``root`` is the smallest id in its component.

    ``edges`` has two id columns and is undirected. Self-loops, duplicates and edges with a null id are ignored.

    Each iteration hooks every node onto its smallest neighbour and contracts the resulting trees into
    their roots. A root with no children is hooked in the next iteration, so two iterations at least halve the
    node count. No step collects a node's adjacency list, and every step is checkpointed.
    """
    remaining_edges = Lookup(_canonicalize_edges(edges.toDF("node", "root")))
    roots = remaining_edges.rows.limit(0)
    while remaining_edges.size:
        parents = _compress_paths(
            remaining_edges.rows.groupBy("node").agg(F.min("root").alias("root"))
        )
        roots = _replace_endpoint_with_parent(roots, "root", parents).unionByName(
            parents.rows
        )
        remaining_edges = Lookup(
            _canonicalize_edges(
                _replace_endpoint_with_parent(
                    _replace_endpoint_with_parent(
                        remaining_edges.rows, "node", parents
                    ),
                    "root",
                    parents,
                )
            )
        )
    return roots


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge from the larger id to the smaller, and deduplicate."""
    valid_edges = edges.filter(col("node") != col("root"))
    return valid_edges.select(
        greatest("node", "root").alias("node"), least("node", "root").alias("root")
    ).distinct()


def _compress_paths(forest: DataFrame) -> Lookup:
    """Map every node to the root of its tree by pointer jumping. Each iteration halves the depth."""
    parents = Lookup(forest)
    while parents.rows.join(
        parents.side().select(col("node").alias("root")), "root", "left_semi"
    ).count():
        parents = Lookup(_replace_endpoint_with_parent(parents.rows, "root", parents))
    return parents


def _replace_endpoint_with_parent(
    edges: DataFrame, endpoint_column: str, parents: Lookup
) -> DataFrame:
    """Replace each node in ``endpoint_column`` with its parent, if it has one."""
    joined = edges.join(
        parents.side().toDF(endpoint_column, "parent"), endpoint_column, "left"
    )
    return joined.withColumn(
        endpoint_column, coalesce("parent", endpoint_column)
    ).select("node", "root")
