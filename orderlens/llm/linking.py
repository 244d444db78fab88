"""Shared helpers for similarity joins: exact-duplicate groups, bounded-size tiles and link aggregation.

Exact duplicates are compared once, through a representative. An oversized bucket is split into blocks (see
:mod:`~orderlens.llm.crowds`), and each pair of blocks to compare forms a tile. Since every pair in a tile
may match, a tile emits one row per linked member instead of one per pair. That is enough to compute exact
link counts and connected components.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
)

from orderlens.llm.components import Lookup, connected_components
from orderlens.llm.crowds import LINKS_SCHEMA
from orderlens.session import materialize

Pairs = tuple[np.ndarray, np.ndarray]


class ExactDuplicates:
    """Groups of (``id``, ``digest``) rows that share a digest. Null digests never match."""

    def __init__(self, rows: DataFrame):
        groups = rows.groupBy("digest").agg(
            F.min("id").alias("node"), count("digest").alias("copies")
        )
        self._repeated = Lookup(groups.filter(col("copies") > 1))

    def classify(self, rows: DataFrame) -> DataFrame:
        """Add ``node``, the smallest id in the row's duplicate group, and ``copies``, the size of that group."""
        joined = rows.join(self._repeated.side(), "digest", "left")
        return joined.withColumns(
            {"node": coalesce("node", "id"), "copies": coalesce("copies", lit(1))}
        )

    def representatives(self, rows: DataFrame) -> DataFrame:
        """Return one row per duplicate group, with ``node`` and ``copies`` in place of ``id`` and ``digest``."""
        return self.classify(rows).filter(col("id") == col("node")).drop("id", "digest")


class Tile:
    """The members of one block or a pair of blocks, sorted by ``node``."""

    def __init__(self, rows: pa.Table):
        self.rows = rows.sort_by("node").combine_chunks()
        self._block = self["block"]
        self._clique = pc.coalesce(self.rows["clique"], self.rows["node"]).to_numpy()
        self._is_diagonal = rows["low_block"][0] == rows["high_block"][0]

    def __getitem__(self, column: str) -> np.ndarray:
        return self.rows[column].to_numpy()

    def holds(self, left: np.ndarray | int, right: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs that this tile should compare.

        Same-block pairs are compared only in that block's diagonal tile. Same-clique pairs are never compared.
        """
        in_tile = (self._block[left] != self._block[right]) | self._is_diagonal
        return in_tile & (self._clique[left] != self._clique[right])

    def condense(self, left: np.ndarray, right: np.ndarray) -> pa.Table:
        """Return, for each linked member, the smallest node reachable in this tile and the number of linked rows."""
        nodes, group_sizes = self["node"], self["copies"]
        link_counts = np.zeros(len(nodes), np.int64)
        np.add.at(link_counts, left, group_sizes[right])
        np.add.at(link_counts, right, group_sizes[left])
        root = np.arange(len(nodes))
        while (is_unmerged := left != right).any():
            left = left[is_unmerged]
            right = right[is_unmerged]
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while (root[root] != root).any():
                root = root[root]
            left, right = root[left], root[right]
        is_linked = link_counts > 0
        return pa.table(
            {
                "node": nodes[is_linked],
                "root": nodes[root[is_linked]],
                "links": link_counts[is_linked],
            }
        )


def link_in_tiles(
    assignments: DataFrame, bucket: Sequence[str], find_pairs: Callable[[Tile], Pairs]
) -> DataFrame:
    """Run ``find_pairs`` on every tile and aggregate the pairs into ``LINKS_SCHEMA`` rows.

    ``assignments`` comes from :func:`~orderlens.llm.crowds.seat_members`. ``find_pairs`` returns the row
    indices of both endpoints of each link that belongs to the tile, and must emit a link in only one bucket.
    """
    paired = assignments.withColumn(
        "partner", explode(sequence(lit(0), col("partners") - 1))
    )
    tile_key = {
        "low_block": least("block", "partner"),
        "high_block": greatest("block", "partner"),
    }

    def link_tile(rows: pa.Table) -> pa.Table:
        tile = Tile(rows)
        return tile.condense(*find_pairs(tile))

    tiles = (
        paired.withColumns(tile_key)
        .drop("partners", "partner")
        .groupBy(*bucket, *tile_key)
    )
    return tiles.applyInArrow(link_tile, LINKS_SCHEMA)


def with_components(classified: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to the output of :meth:`ExactDuplicates.classify`.

    ``links`` must contain all links, as ``LINKS_SCHEMA`` rows.
    """
    links = materialize(links)
    roots = connected_components(links.select("node", "root"))
    counts_and_roots = links.drop("root").unionByName(roots, allowMissingColumns=True)
    node_stats = Lookup(
        counts_and_roots.groupBy("node").agg(
            F.sum("links").alias("links"), F.min("root").alias("root")
        )
    )
    component_id = coalesce("root", "node")
    return classified.join(node_stats.side(), "node", "left").withColumns(
        {
            "n_links": coalesce("links", lit(0)) + col("copies") - 1,
            "component_id": component_id,
            "kept": col("id") == component_id,
        }
    )
