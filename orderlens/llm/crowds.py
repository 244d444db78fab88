"""Split oversized buckets into blocks, so that the cost of a near-duplicate group is linear in its size.

Near-duplicates cluster around a common original. By the triangle inequality, points within half the
distance threshold of one centre are all linked: they form a clique, whose links can be counted without
pairwise comparison. A bucket's largest clique gets dedicated blocks, which are compared only with the
bucket's other members. The choice of centre affects performance, never the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any, NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from orderlens.llm.components import Lookup
from orderlens.operators.frames import literal_rows, prepare_lookup_join
from orderlens.schemas import LONG, record
from orderlens.session import materialize

LINKS_SCHEMA = record(node=LONG, root=LONG, links=LONG)
"""A node, a reachable node with an equal or smaller id, and a partial count of its links to other nodes' rows."""


class Geometry(Protocol):
    """Operations that a similarity measure must provide for clique detection."""

    def centre(self, points: np.ndarray) -> bytes:
        """Return a serialized centre that is close to many of the points."""

    def is_central(self, point: Any, centre: bytes) -> bool:
        """Return whether the point is close enough to the centre that any two such points are linked."""


class BlockAssignment(NamedTuple):
    """Block assignments to compare in tiles (``seats``) and the links that tiles skip (``clique_links``)."""

    seats: DataFrame
    clique_links: DataFrame


def seat_members(
    members: DataFrame,
    bucket: Sequence[str],
    load: Column,
    points: DataFrame,
    geometry: Geometry,
) -> BlockAssignment:
    """Assign each member a nullable ``clique``, a ``block`` and a ``partners`` count.

    A member is compared with the blocks numbered below ``partners``. ``members`` has ``node``, ``copies`` and the
    ``bucket`` columns, and ``load`` is the fraction of a block that one member fills. ``points`` maps each
    ``node`` to its ``point``. A bucket that is a single clique gets no block assignments.
    """
    keyed = members.withColumns({"crowd": xxhash64(*bucket), "load": load})
    bucket_sizes = keyed.groupBy("crowd").agg(
        count("node").alias("size"), ceil(F.sum("load")).alias("blocks")
    )
    oversized_buckets = Lookup(bucket_sizes.filter(col("blocks") > 1))
    if not oversized_buckets.size:
        single_block_cols = {
            "clique": lit(None).cast(LONG),
            "block": lit(0),
            "partners": lit(1),
        }
        return BlockAssignment(
            members.withColumns(single_block_cols),
            literal_rows(members.sparkSession, LINKS_SCHEMA),
        )

    oversized_members = keyed.select("node", "copies", "crowd", "load").join(
        oversized_buckets.side(), "crowd"
    )
    cliques = _find_cliques(oversized_members, points, geometry)
    membership = cliques.side().select("node", col("root").alias("clique"))
    layouts = Lookup(
        _plan_block_layouts(oversized_members.join(membership, "node", "left"))
    )

    with_layout = keyed.join(membership, "node", "left").join(
        layouts.side(), "crowd", "left"
    )
    non_core_blocks = coalesce("loose_blocks", lit(1))
    core_blocks = coalesce("core_blocks", lit(0))
    in_core = col("clique") == col("core")
    node_hash = xxhash64("node")
    assignments = with_layout.select(
        *members.columns,
        "clique",
        when(in_core, non_core_blocks + pmod(node_hash, core_blocks))
        .otherwise(pmod(node_hash, non_core_blocks))
        .alias("block"),
        when(in_core, non_core_blocks)
        .otherwise(non_core_blocks + core_blocks)
        .alias("partners"),
    )
    return BlockAssignment(assignments.filter(col("partners") > 0), cliques.rows)


def _find_cliques(
    oversized_members: DataFrame, points: DataFrame, geometry: Geometry
) -> Lookup:
    """Return ``LINKS_SCHEMA`` rows for the nodes near the centre of their largest oversized bucket.

    Each centre is estimated from a sample of about one block.
    """

    def compute_centre(block: pa.Table) -> pa.Table:
        centre = geometry.centre(block.sort_by("node")["point"].to_numpy())
        return pa.table({"crowd": block["crowd"][:1], "centre": [centre]})

    @arrow_udf("boolean")
    def is_central(points: pa.Array, centres: pa.Array) -> pa.Array:
        pairs = zip(points.to_numpy(zero_copy_only=False), centres.to_pylist())
        return pa.array(
            [geometry.is_central(point, centre) for point, centre in pairs], pa.bool_()
        )

    largest_buckets = oversized_members.groupBy("node", "copies").agg(
        F.max(struct("size", "crowd", "blocks")).alias("largest")
    )
    bucketed_points = points.join(
        Lookup(
            largest_buckets.select("node", "copies", "largest.crowd", "largest.blocks")
        ).side(),
        "node",
    )
    first_blocks = bucketed_points.filter(pmod(xxhash64("node"), "blocks") == 0)
    centres = prepare_lookup_join(
        first_blocks.groupBy("crowd").applyInArrow(
            compute_centre, "crowd long, centre binary"
        )
    )
    flagged = bucketed_points.join(centres, "crowd").withColumn(
        "is_central", is_central("point", "centre")
    )
    central_nodes = materialize(
        flagged.select("node", "copies", "crowd", "is_central")
    ).filter("is_central")

    clique_totals = Lookup(
        central_nodes.groupBy("crowd").agg(
            F.min("node").alias("root"), F.sum("copies").alias("rows")
        )
    )
    link_count = (col("rows") - col("copies")).alias("links")
    return Lookup(
        central_nodes.join(clique_totals.side(), "crowd").select(
            "node", "root", link_count
        )
    )


def _plan_block_layouts(oversized_members: DataFrame) -> DataFrame:
    """Return each oversized bucket's largest clique (``core``) and its core and non-core block counts."""
    clique_loads = oversized_members.groupBy("crowd", "clique").agg(
        F.sum("load").alias("load")
    )
    largest_clique = F.max(when(col("clique").isNotNull(), struct("load", "clique")))
    bucket_loads = clique_loads.groupBy("crowd").agg(
        F.sum("load").alias("load"), largest_clique.alias("largest")
    )
    core_load = coalesce("largest.load", lit(0.0))
    return bucket_loads.select(
        "crowd",
        col("largest.clique").alias("core"),
        ceil(core_load).alias("core_blocks"),
        ceil(col("load") - core_load).alias("loose_blocks"),
    )
