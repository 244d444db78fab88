"""Interleave sources according to target weights using Pfair scheduling.

The mixture is a sequence of slots, each holding one block of documents. Block j (zero-based) of a source
with weight w is released at slot floor(j / w) and due before slot ceil((j + 1) / w). Earliest-deadline-first
scheduling meets all deadlines, so after any t slots each source's block count differs from w * t by less
than one.

With weights expressed as integer shares of a period, the schedule is periodic. Only one period is
computed, in parallel chunks if it is longer than ``MAX_PERIOD``, and each document's slot is derived from
its rank within its source. Ranks are computed over range partitions, so no source has to fit in a single
task.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    least,
    lit,
    try_divide,
    when,
    xxhash64,
)

from orderlens.llm.pfair import (
    SCHEDULE_SCHEMA,
    iter_pfair_schedule,
    build_distributed_schedule,
)
from orderlens.llm.rows import deduplicate_by_id
from orderlens.operators.frames import literal_rows
from orderlens.operators.ordering import (
    add_cumulative_columns,
    add_sort_position,
    total,
)
from orderlens.schemas import INT, LONG, STRING, record
from orderlens.session import materialize, materialize_as_table

logger = logging.getLogger(__name__)

MAX_PERIOD = 65_536

Weights = Mapping[str | None, float]


class CappedWeights(dict[str | None, int]):
    """Source weights with a per-source document limit for the ``None`` pool, set only if a source exceeds it."""

    def __init__(
        self, weights: Mapping[str | None, int], pooled_limit: int | None = None
    ):
        super().__init__(weights)
        self.pooled_limit = pooled_limit


def to_integer_shares(weights: Sequence[float]) -> list[int]:
    """Convert positive weights to integer shares of a period.

    Shares are exact if the weights are integers or the period fits ``MAX_PERIOD``, and rounded otherwise.
    """
    exact_weights = [Fraction(str(weight)) for weight in weights]
    total_weight = sum(exact_weights)
    period = math.lcm(
        *((weight / total_weight).denominator for weight in exact_weights)
    )
    if any(weight.denominator > 1 for weight in exact_weights):
        period = min(period, MAX_PERIOD)
    return [max(round(weight / total_weight * period), 1) for weight in exact_weights]


def pfair_period(shares: Sequence[int]) -> list[list[int]]:
    """Return each source's slots in one period of ``sum(shares)`` slots. Ties go to the first source."""
    slots: list[list[int]] = [[] for _ in shares]
    for source, _, slot in iter_pfair_schedule(
        shares, [0] * len(shares), range(sum(shares))
    ):
        slots[source].append(slot)
    return slots


def capped_weights(
    documents: DataFrame,
    *,
    cap: float = 1.0,
    named_sources: int = 1_000,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> CappedWeights:
    """Weight each source by its document count, capped at ``cap`` times the mean count.

    The mean covers all sources, including the null source, and documents are counted as in :func:`mix_sources`.
    The largest ``named_sources`` sources each get their own weight. The rest and the null source are also
    capped individually, then summed into the weight under ``None``. Weights are exact document counts, so
    with a block size of 1 every source within the cap is selected in full.
    """
    counts = materialize(
        _get_source_per_id(documents, id_col, source_col).groupBy("source").count()
    )
    num_documents, num_sources = counts.agg(F.sum("count"), count("*")).first()
    if not num_sources:
        return CappedWeights({})
    limit = math.ceil(cap * num_documents / num_sources)
    largest = (
        counts.filter(col("source").isNotNull())
        .orderBy(desc("count"), "source")
        .limit(named_sources)
    )
    sizes = dict(largest.collect())
    targets = {source: min(size, limit) for source, size in sizes.items()}
    if num_pooled := num_documents - sum(sizes.values()):
        targets[None] = counts.agg(F.sum(least("count", lit(limit)))).first()[0] - sum(
            targets.values()
        )
    return CappedWeights(targets, limit if num_pooled > targets.get(None, 0) else None)


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    *,
    block_size: int = 1,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Assign each document a position in a mixture with the given weights, which need not sum to 1.

    Each source is shuffled by ``seed`` and split into blocks of ``block_size`` documents; its last block may
    be partial. The null source and all unlisted sources share the weight under ``None``. The mixture ends
    at the first slot whose source is exhausted, since the weights cannot be maintained past that point.
    With :class:`CappedWeights`, a pooled source's documents beyond ``pooled_limit`` are never selected.

    Returns one row per document: its id, ``source``, the source's ``target_weight``, its ``block``, the
    block's ``release`` and ``deadline``, its ``offset`` in the block, ``selected`` and ``slot``. The mixture
    is the selected rows ordered by (``slot``, ``offset``). Unselected rows have a null ``slot``, and also a
    null release and deadline if their source has no weight.

    A weighted source without documents is ignored with a warning. Rows with a null id are dropped and the
    rest are deduplicated by id. Empty input gives an empty result. Text and other columns are ignored.
    """
    if block_size < 1 or not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError(
            "blocks need at least one document, and weights must be finite and not negative"
        )
    spark = documents.sparkSession
    sources = [None, *sorted(source for source in weights if source is not None)]
    lane_lookup = literal_rows(
        spark,
        record(source=STRING, lane=INT),
        ({"source": source, "lane": lane} for lane, source in enumerate(sources)),
    )
    with_lane = (
        _get_source_per_id(documents, id_col, source_col)
        .join(broadcast(lane_lookup), "source", "left")
        .fillna(0, "lane")
    )
    hashed = with_lane.withColumn("draw", xxhash64(lit(seed), "id"))
    pooled_limit = weights.pooled_limit if isinstance(weights, CappedWeights) else None
    ordered = add_sort_position(
        _with_surplus(hashed, pooled_limit), "lane", "surplus", "draw", "id"
    )
    doc_counts = dict(ordered.filter(~col("surplus")).groupBy("lane").count().collect())

    weighted_lanes = [
        lane for lane, source in enumerate(sources) if weights.get(source, 0) > 0
    ]
    if empty_sources := [
        sources[lane] for lane in weighted_lanes if lane not in doc_counts
    ]:
        logger.warning(
            "sources with a weight but no documents are ignored: %s", empty_sources
        )
    active_lanes = [lane for lane in weighted_lanes if lane in doc_counts]
    shares = dict(
        zip(
            active_lanes,
            to_integer_shares([weights[sources[lane]] for lane in active_lanes]),
        )
    )
    period = sum(shares.values())
    block_counts = {lane: -(-doc_counts[lane] // block_size) for lane in active_lanes}
    schedule = _build_schedule(
        spark, list(shares.values()), sum(block_counts.values()) + 1
    )
    first_missing_blocks = literal_rows(
        spark,
        record(lane=INT, block=LONG),
        ({"lane": lane, "block": block} for lane, block in block_counts.items()),
    )
    end_slot = (
        _with_slots(first_missing_blocks, shares, schedule)
        .agg(F.min("slot"))
        .first()[0]
        or 0
    )

    ranked = add_cumulative_columns(ordered, ["lane"], rank=total(lit(1)))
    scheduled = _with_slots(
        ranked.withColumn("block", expr(f"rank div {block_size}")), shares, schedule
    )
    is_selected = coalesce(col("slot") < end_slot, lit(False)) & ~col("surplus")
    return scheduled.select(
        col("id").alias(id_col),
        "source",
        coalesce(try_divide("share", lit(period)), lit(0.0)).alias("target_weight"),
        "block",
        "release",
        "deadline",
        (col("rank") % block_size).alias("offset"),
        is_selected.alias("selected"),
        when(is_selected, col("slot")).alias("slot"),
    )


def _get_source_per_id(documents: DataFrame, id_col: str, source_col: str) -> DataFrame:
    projected = documents.select(
        col(id_col).alias("id"), col(source_col).cast("string").alias("source")
    )
    return deduplicate_by_id(projected, "id")


def _with_surplus(df: DataFrame, limit: int | None) -> DataFrame:
    """Add a ``surplus`` flag for pooled rows (lane 0) that exceed the per-source ``limit``."""
    uncapped = df.withColumn("surplus", lit(False))
    if limit is None:
        return uncapped
    # Rehash before sampling: keeping the lowest ``draw`` values would cluster a large source's
    # remaining rows at the start of the lane.
    pooled = df.filter(col("lane") == 0).withColumn("lot", xxhash64("draw"))
    ranked = add_cumulative_columns(
        add_sort_position(pooled, "source", "lot", "id"), ["source"], rank=total(lit(1))
    )
    capped = ranked.select(*df.columns, (col("rank") >= limit).alias("surplus"))
    return uncapped.filter(col("lane") != 0).unionByName(capped)


def _build_schedule(
    spark: SparkSession, shares: Sequence[int], required_slots: int
) -> DataFrame:
    """Build the schedule for one period, with one row per slot.

    A period longer than ``MAX_PERIOD`` is truncated to ``required_slots``, which must cover the mixture's end.
    """
    if sum(shares) > MAX_PERIOD:
        return materialize_as_table(
            build_distributed_schedule(
                spark, shares, min(sum(shares), required_slots), MAX_PERIOD
            )
        )
    schedule_rows = (
        {"member": source_index, "turn": block, "place": slot}
        for source_index, slots in enumerate(pfair_period(shares))
        for block, slot in enumerate(slots)
    )
    return broadcast(literal_rows(spark, SCHEDULE_SCHEMA, schedule_rows))


def _with_slots(
    blocks: DataFrame, shares: Mapping[int, int], schedule: DataFrame
) -> DataFrame:
    """Add ``share``, ``release``, ``deadline`` and ``slot`` from the per-lane ``shares`` and the ``schedule``."""
    period = sum(shares.values())
    share_lookup = literal_rows(
        blocks.sparkSession,
        record(lane=INT, member=LONG, share=LONG),
        (
            {"lane": lane, "member": source_index, "share": shares[lane]}
            for source_index, lane in enumerate(shares)
        ),
    )
    keyed_blocks = blocks.join(broadcast(share_lookup), "lane", "left").withColumn(
        "turn", col("block") % col("share")
    )
    decimal_period = f"CAST({period} AS DECIMAL(19, 0))"
    return keyed_blocks.join(schedule, ["member", "turn"], "left").withColumns(
        {
            "release": expr(f"block * {decimal_period} div share"),
            "deadline": expr(f"((block + 1) * {decimal_period} + share - 1) div share"),
            "slot": expr(f"(block div share) * {period} + place"),
        }
    )
