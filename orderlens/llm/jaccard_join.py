"""Exact self-join of documents by the Jaccard similarity of their word shingles.

Sets are compared in size-banded tiles. Within a tile, bit counts on hashed bitmap signatures give an
upper bound on each overlap, and only the remaining candidates have their sorted arrays intersected.

Tiling a whole band would make the tile count quadratic in the corpus size, so each band is first
partitioned into buckets without losing any pair. Sets that share a key from
:meth:`~orderlens.llm.shingles.SizeBands.keys` are grouped under the smallest id with that key, their hub.
Most documents share no key and never reach a tile. Near-duplicates share many keys but few hubs, and
when they overflow a block, those closest to their consensus set skip pairwise comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    inline,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.types import ArrayType

from orderlens.llm.components import Lookup
from orderlens.llm.crowds import seat_members
from orderlens.llm.linking import (
    ExactDuplicates,
    Pairs,
    Tile,
    link_in_tiles,
    with_components,
)
from orderlens.llm.rows import (
    TextAnnotator,
    annotate,
    limit_arrow_batch_size,
    deduplicate_by_id,
    encode_utf8,
)
from orderlens.llm.shingles import (
    BAND_MASK,
    BOILERPLATE_FLAG,
    ShingleGeometry,
    SizeBands,
    SortedSets,
    shingle_set,
)
from orderlens.operators.frames import prepare_lookup_join, repartition_small_input
from orderlens.schemas import BINARY, LONG, record
from orderlens.session import materialize, materialize_as_table

_SKETCH_SCHEMA = record(n_shingles=LONG, digest=BINARY, keys=ArrayType(LONG))
_BUCKET_KEY = ("band", "hub")
_SHINGLES_PER_BLOCK = 1_000_000

# Boilerplate detection only affects which blocking keys are chosen for a set, never the result.
_BOILERPLATE_SHINGLES = 2**17
_BOILERPLATE_USES_PER_BATCH = 4
_RARITY_MASK = 2**23 - 1


def jaccard_join(
    documents: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_rows: int = 512,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Link all documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per document: its integer id, ``n_shingles``, ``n_links`` (the number of directly linked
    documents), ``component_id`` (the smallest id in its connected component) and ``kept`` (whether it has
    that id). Links are never dropped or capped. Shingles are compared by 64-bit hashes. A tile holds about
    twice ``block_rows`` sets, or fewer if they are large.

    Texts are not truncated, and one with fewer than ``shingle_words`` words is a single shingle. Null and
    blank texts have no shingles and are never linked. Rows with a null id are dropped, and the rest are
    deduplicated by id. Empty input gives an empty result, and other columns are ignored.
    """
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word, not {shingle_words}")
    bands = SizeBands(threshold)
    projected = documents.select(
        col(id_col).cast("long").alias("id"), col(text_col).alias("text")
    )
    texts = repartition_small_input(deduplicate_by_id(projected, "id"))

    make_sketcher = partial(
        _make_sketcher,
        shingle_words,
        bands,
        _find_boilerplate_shingles(texts, shingle_words),
    )
    sketches = materialize_as_table(
        annotate(texts, "text", _SKETCH_SCHEMA, make_sketcher).drop("text")
    )
    exact_duplicates = ExactDuplicates(sketches)

    load = greatest(
        lit(1 / block_rows), lit(bands.starts)[col("band") + 1] / _SHINGLES_PER_BLOCK
    )
    members = _assign_buckets(exact_duplicates.representatives(sketches))
    points = texts.select(col("id").alias("node"), encode_utf8("text").alias("point"))
    assignments, clique_links = seat_members(
        members, _BUCKET_KEY, load, points, ShingleGeometry(shingle_words, bands)
    )
    links = link_in_tiles(
        _with_shingle_sets(assignments, texts, shingle_words),
        _BUCKET_KEY,
        partial(_find_similar_pairs, bands),
    )
    clustered = with_components(
        exact_duplicates.classify(sketches), links.unionByName(clique_links)
    )
    return clustered.select(
        col("id").alias(id_col), "n_shingles", "n_links", "component_id", "kept"
    )


def _find_boilerplate_shingles(texts: DataFrame, shingle_words: int) -> np.ndarray:
    """Return a bounded array of the most frequent shingles, using per-batch counts over all texts."""

    def count_frequent_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            shingles = np.concatenate(
                [shingle_set(text.as_py(), shingle_words) for text in batch.column(0)]
            )
            shingles.sort()
            lag = _BOILERPLATE_USES_PER_BATCH - 1
            values, excess_counts = np.unique(
                shingles[lag:][shingles[lag:] == shingles[:-lag]], return_counts=True
            )
            yield pa.record_batch(
                {"shingle": values.view(np.int64), "uses": excess_counts + lag}
            )

    limit_arrow_batch_size(texts.sparkSession)
    counts = texts.select(encode_utf8("text")).mapInArrow(
        count_frequent_shingles, "shingle long, uses long"
    )
    ranked = (
        counts.groupBy("shingle")
        .agg(F.sum("uses").alias("uses"))
        .orderBy(desc("uses"), "shingle")
    )
    return ranked.limit(_BOILERPLATE_SHINGLES).toArrow()["shingle"].to_numpy()


def _make_sketcher(
    shingle_words: int, bands: SizeBands, boilerplate: np.ndarray
) -> TextAnnotator:
    is_rare = np.ones(_RARITY_MASK + 1, bool)
    is_rare[boilerplate & _RARITY_MASK] = False

    def compute_sketch(text: str) -> tuple:
        shingles = shingle_set(text.encode(), shingle_words)
        digest = xxhash.xxh3_128_digest(shingles) if len(shingles) else None
        return (
            len(shingles),
            digest,
            bands.keys(shingles, is_rare[shingles & _RARITY_MASK]),
        )

    return compute_sketch


def _assign_buckets(sketches: DataFrame) -> DataFrame:
    """Return a (``node``, ``copies``, ``band``, ``hub``) row for every bucket that a set belongs to.

    A key with a rare shingle occurs in too few sets to cause skew, so one shuffle finds its hub. Only
    boilerplate keys, which include those of large near-duplicate groups, are aggregated and joined back.
    """
    keyed = sketches.select("node", "copies", explode("keys").alias("key"))
    may_be_hot = col("key").bitwiseAND(BOILERPLATE_FLAG) != 0
    hub = F.min("node")
    node_count = count("node")
    key_window = Window.partitionBy("key")
    cold_rows = keyed.filter(~may_be_hot).withColumns(
        {"hub": hub.over(key_window), "holders": node_count.over(key_window)}
    )
    hot_keys = (
        keyed.filter(may_be_hot)
        .groupBy("key")
        .agg(hub.alias("hub"), node_count.alias("holders"))
    )
    hot_rows = keyed.filter(may_be_hot).join(
        Lookup(hot_keys.filter("holders > 1")).side(), "key"
    )

    band = col("key").bitwiseAND(BAND_MASK).cast("int").alias("band")
    members = materialize(
        cold_rows.filter("holders > 1")
        .unionByName(hot_rows)
        .select("node", "copies", band, "hub")
        .distinct()
    )
    # Merge each bucket into its hub's own smallest hub. This loses no pairs and leaves most sets in one bucket.
    min_hubs = Lookup(
        members.groupBy("band", col("node").alias("hub")).agg(
            F.min("hub").alias("first_hub")
        )
    )
    merged = members.join(min_hubs.side(), list(_BUCKET_KEY)).withColumn(
        "hub", col("first_hub")
    )
    return materialize(merged.drop("first_hub").distinct())


def _with_shingle_sets(
    assignments: DataFrame, texts: DataFrame, shingle_words: int
) -> DataFrame:
    """Add each member's ``shingles`` and its ``earlier_hubs`` in the band, shingling each text only once."""
    node_assignments = sort_array(
        collect_list(struct("band", "hub", "block", "partners"))
    ).alias("seats")
    members = prepare_lookup_join(
        assignments.groupBy("node", "copies", "clique").agg(node_assignments)
    )
    shingled = annotate(
        texts.withColumnRenamed("id", "node").join(members, "node"),
        "text",
        record(shingles=BINARY),
        lambda: lambda text: (shingle_set(text.encode(), shingle_words).tobytes(),),
    )
    exploded = shingled.select(
        "node", "copies", "clique", "shingles", "seats", inline("seats")
    )
    earlier_assignments = F.filter(
        "seats", lambda x: (x["band"] == col("band")) & (x["hub"] < col("hub"))
    )
    return exploded.withColumn("earlier_hubs", earlier_assignments["hub"]).drop("seats")


def _find_similar_pairs(bands: SizeBands, tile: Tile) -> Pairs:
    """Return a tile's matching pairs. Each is emitted in the band of its smaller set, at the first shared hub."""
    arrays = [np.frombuffer(shingles, np.uint64) for shingles in tile["shingles"]]
    sets = SortedSets(arrays)
    earlier_hubs = SortedSets(tile["earlier_hubs"])
    bitmaps = sets.bitmaps()
    is_in_band = sets.sizes < bands.starts[tile["band"][0] + 1]

    # Two sets have the same symmetric difference as their deltas from any third set. Near-duplicates have
    # small deltas from the tile's consensus set, so those are cheaper to compare.
    consensus = sets.consensus()
    deltas = SortedSets(
        [np.setxor1d(shingles, consensus, assume_unique=True) for shingles in arrays]
    )

    matches = []
    for i in range(len(arrays)):
        candidates = np.arange(i + 1, len(arrays))
        candidates = candidates[
            tile.holds(i, candidates) & (is_in_band[i] | is_in_band[candidates])
        ]
        candidates = candidates[earlier_hubs.overlaps(i, candidates) == 0]

        total_sizes = sets.sizes[i] + sets.sizes[candidates]
        hamming_distances = np.bitwise_count(bitmaps[i] ^ bitmaps[candidates]).sum(
            axis=1, dtype=np.int64
        )
        may_match = bands.similar((total_sizes - hamming_distances) // 2, total_sizes)
        candidates = candidates[may_match]
        total_sizes = total_sizes[may_match]

        sym_diff_sizes = (
            deltas.sizes[i]
            + deltas.sizes[candidates]
            - 2 * deltas.overlaps(i, candidates)
        )
        matches.append(
            candidates[bands.similar((total_sizes - sym_diff_sizes) // 2, total_sizes)]
        )
    return np.repeat(np.arange(len(arrays)), list(map(len, matches))), np.concatenate(
        matches
    )
