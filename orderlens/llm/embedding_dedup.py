"""Find near-duplicate embeddings using inverted lists with product-quantized residuals (IVF-PQ).

Each vector is encoded into one list and probes every list that could contain a match. Lookup tables give
its distance to the encoded vectors there, and close candidates are verified with the exact cosine.
Probe selection and candidate pruning both use distance bounds, so the index affects cost but never the
result: recall is 1. When near-duplicates make a list oversized, those closest to their centre skip
pairwise comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    exists,
    explode,
    lit,
    mode,
    size,
    struct,
    when,
    xxhash64,
)

from orderlens.llm.crowds import seat_members
from orderlens.llm.linking import (
    ExactDuplicates,
    Pairs,
    Tile,
    link_in_tiles,
    with_components,
)
from orderlens.llm.product_quantizer import ProductQuantizer, pad_or_truncate
from orderlens.llm.rows import (
    as_matrix,
    bounded_sample,
    is_finite_vector,
    deduplicate_by_id,
)
from orderlens.session import materialize_as_table

_INVERTED_LIST_KEY = ("scope", "dimensions", "list")
_ROWS_PER_SLICE = 512
_ROUNDING_TOLERANCE = 1e-6
# Vectors that only probe a list are not compared with each other there, so a tile can hold more of them.
_PROBE_LOAD = 1 / 8


@dataclass(frozen=True)
class IndexSettings:
    """Configuration for the IVF-PQ index.

    The index is fitted on a sample of at most ``sample_rows`` vectors and ``sample_values`` components. It
    has one list per ``rows_per_list`` vectors, up to ``max_lists``, and codes of ``subspaces`` bytes. A list
    of more than ``block_rows`` vectors is split into tiles; a probe-only vector counts as an eighth of a row.
    """

    sample_rows: int = 65_536
    sample_values: int = 2**23
    rows_per_list: int = 1_024
    max_lists: int = 8_192
    subspaces: int = 8
    block_rows: int = 1_024


@dataclass(frozen=True)
class CosineGeometry:
    """Geometry for vectors of equal dimension, linked when their cosine similarity is at least ``threshold``."""

    threshold: float

    def centre(self, points: np.ndarray) -> bytes:
        """Pick the vector in the first slice with the most neighbours and return their mean direction."""
        unit_vectors = _l2_normalize(np.stack(points, dtype=float))
        adjacency = (
            unit_vectors[:_ROWS_PER_SLICE] @ unit_vectors.T
            >= self.threshold - _ROUNDING_TOLERANCE
        )
        return (
            unit_vectors[adjacency[adjacency.sum(axis=1).argmax()]]
            .mean(axis=0)
            .tobytes()
        )

    def is_central(self, point: np.ndarray, centre: bytes) -> bool:
        """Return whether the normalized point is within half the link radius of the centre, allowing for rounding."""
        distance = np.linalg.norm(
            _l2_normalize(point.astype(float)) - np.frombuffer(centre)
        )
        return bool(
            2 * distance < math.sqrt(2 - 2 * self.threshold) - _ROUNDING_TOLERANCE
        )


def embedding_near_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.98,
    *,
    within: str | None = None,
    index: IndexSettings = IndexSettings(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Link all vectors whose double-precision cosine similarity is at least ``threshold``.

    Returns one row per vector: its integer id, ``n_links`` (the number of directly linked vectors),
    ``component_id`` (the smallest id in its connected component) and ``kept`` (whether it has that id). With
    ``within``, only rows with equal values in that column are compared, and nulls never match.

    Vectors that are null, empty or zero, or have a null or non-finite component, are never linked, nor are
    vectors of different dimensions. Rows with a null id are dropped, and the rest are deduplicated by id.
    Empty input gives an empty result, and other columns are ignored.
    """
    if not -1 <= threshold <= 1:
        raise ValueError(f"a cosine lies between -1 and 1, not at {threshold}")
    radius = math.sqrt(2 - 2 * threshold) + _ROUNDING_TOLERANCE
    scope, vector = col("scope"), col("vector")
    projected = embeddings.select(
        col(id_col).cast("long").alias("id"),
        (col(within) if within else lit(0)).alias("scope"),
        col(vector_col).alias("vector"),
    )
    is_comparable = (
        scope.isNotNull()
        & is_finite_vector(vector)
        & exists(vector, lambda value: value != 0)
    )
    digest = struct(
        xxhash64(scope, vector).alias("high"),
        xxhash64(size(vector), vector, scope).alias("low"),
    )
    hashed = deduplicate_by_id(projected, "id").withColumn(
        "digest", when(is_comparable, digest)
    )

    exact_duplicates = ExactDuplicates(hashed)
    distinct_vectors = exact_duplicates.representatives(hashed.filter(is_comparable))
    quantizer = _fit_quantizer(distinct_vectors, index)
    encoded = materialize_as_table(_encode(distinct_vectors, quantizer, radius))
    probes = encoded.withColumn("dimensions", size(vector)).withColumn(
        "list", explode("probes")
    )
    load = when(col("list") == col("home"), 1).otherwise(_PROBE_LOAD) / index.block_rows
    points = encoded.select("node", vector.alias("point"))
    assignments, clique_links = seat_members(
        probes, _INVERTED_LIST_KEY, load, points, CosineGeometry(threshold)
    )
    links = link_in_tiles(
        assignments,
        _INVERTED_LIST_KEY,
        partial(_find_close_pairs, quantizer, radius, threshold),
    )
    clustered = with_components(
        exact_duplicates.classify(hashed), links.unionByName(clique_links)
    )
    return clustered.select(col("id").alias(id_col), "n_links", "component_id", "kept")


def _to_unit_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return _l2_normalize(as_matrix(vectors, float))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Normalize vectors to unit length, first scaling by a power of two to avoid overflow when squaring."""
    scaled = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=-1, keepdims=True))[1]
    )
    return scaled / np.linalg.norm(scaled, axis=-1, keepdims=True)


def _fit_quantizer(vectors: DataFrame, index: IndexSettings) -> ProductQuantizer:
    n_vectors, modal_dim = vectors.agg(
        count("node"), mode(size("vector"), True)
    ).first()
    if not n_vectors:
        return ProductQuantizer.fit(np.ones((1, 1)), 1, index.subspaces)
    eligible = vectors.filter(size("vector") == modal_dim)
    sampled_nodes = bounded_sample(
        eligible.select("node"),
        max(min(index.sample_rows, index.sample_values // modal_dim), 1),
        "node",
    )
    sample = eligible.join(
        broadcast(vectors.sparkSession.createDataFrame(sampled_nodes)), "node"
    )
    shuffled = (
        sample.select(xxhash64("node").alias("draw"), "vector")
        .toArrow()
        .sort_by("draw")
    )
    n_lists = min(math.ceil(n_vectors / index.rows_per_list), index.max_lists)
    return ProductQuantizer.fit(
        _to_unit_matrix(shuffled["vector"]), n_lists, index.subspaces
    )


def _encode(
    vectors: DataFrame, quantizer: ProductQuantizer, radius: float
) -> DataFrame:
    """Add each vector's assigned list (``home``), PQ ``code``, quantization ``error`` and the lists it ``probes``."""

    @arrow_udf("home int, code binary, error double, probes array<int>")
    def build_index_entries(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_SLICE):
                points = pad_or_truncate(
                    _to_unit_matrix(batch.slice(start, _ROWS_PER_SLICE)),
                    quantizer.width,
                )
                assigned_lists, codes, errors = quantizer.encode(points)
                probes = [
                    np.flatnonzero(mask)
                    for mask in quantizer.probes(points, assigned_lists, radius)
                ]
                columns = {
                    "home": pa.array(assigned_lists, pa.int32()),
                    "code": pa.array([code.tobytes() for code in codes], pa.binary()),
                    "error": pa.array(errors),
                    "probes": pa.array(probes, pa.list_(pa.int32())),
                }
                yield pa.StructArray.from_arrays(list(columns.values()), list(columns))

    return vectors.withColumn("entry", build_index_entries("vector")).select(
        *vectors.columns, "entry.*"
    )


def _find_close_pairs(
    quantizer: ProductQuantizer, radius: float, threshold: float, tile: Tile
) -> Pairs:
    """Return a tile's matching pairs. If two vectors probe each other's lists, the lower list id emits the pair."""
    list_id = tile["list"][0]
    assigned_lists = tile["home"]
    members = np.flatnonzero(assigned_lists == list_id)
    unit_vectors = _to_unit_matrix(tile.rows["vector"])
    codes = np.frombuffer(b"".join(tile["code"][members]), np.uint8).reshape(
        len(members), len(quantizer.codebooks)
    )
    # By the triangle inequality, the distance to a match's code is at most the radius plus its quantization error.
    max_distances = radius + tile["error"][members]

    pairs = []
    for queries in np.split(
        np.arange(len(assigned_lists)),
        range(_ROWS_PER_SLICE, len(assigned_lists), _ROWS_PER_SLICE),
    ):
        is_candidate = (
            quantizer.distances(
                pad_or_truncate(unit_vectors[queries], quantizer.width), list_id, codes
            )
            <= max_distances
        )
        is_candidate &= tile.holds(queries[:, None], members) & (
            (assigned_lists[queries, None] != list_id) | (queries[:, None] < members)
        )
        query_mask = is_candidate.any(axis=1)
        member_mask = is_candidate.any(axis=0)
        cosines = (
            unit_vectors[queries[query_mask]] @ unit_vectors[members[member_mask]].T
        )
        rows, columns = np.nonzero(
            is_candidate[np.ix_(query_mask, member_mask)] & (cosines >= threshold)
        )
        pairs.append(
            np.stack([queries[query_mask][rows], members[member_mask][columns]])
        )
    left, right = np.hstack(pairs)

    probes = tile.rows["probes"]
    n_lists = len(quantizer.centroids)
    probe_keys = (
        pc.list_parent_indices(probes).to_numpy() * n_lists
        + pc.list_flatten(probes).to_numpy()
    )
    emitted_elsewhere = (assigned_lists[left] < list_id) & np.isin(
        right * n_lists + assigned_lists[left], probe_keys
    )
    return left[~emitted_elsewhere], right[~emitted_elsewhere]
