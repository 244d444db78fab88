"""Compute Pfair schedules from integer shares, for periods of any length.

Earliest-deadline-first scheduling is sequential, but it can resume at any slot given the released blocks
still pending there. Only a source's latest block can be pending, since the previous one is already due.
The backlog (the number of pending blocks) depends only on release times. The minimum backlog since a
block's release, stored as ``room``, bounds how many blocks at least that old can still be pending. The
pending blocks are those with the latest deadlines that satisfy these bounds. A long period can therefore
be split into chunks and scheduled in parallel, with exactly the same result as a sequential pass.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, struct

from orderlens.schemas import LONG, record

SCHEDULE_SCHEMA = record(member=LONG, turn=LONG, place=LONG)
_MIN_BACKLOG_SCHEMA = record(stretch=LONG, member=LONG, turn=LONG, room=LONG)


def iter_pfair_schedule(
    shares: Sequence[int], served: Sequence[int], slots: range
) -> Iterator[tuple[int, int, int]]:
    """Yield (source, block, slot) for each of ``slots``. Ties go to the first source.

    ``served`` holds the number of blocks already scheduled for each source.
    """
    period, served = sum(shares), list(served)
    release_queue = sorted(
        (served[source] * period // share, source)
        for source, share in enumerate(shares)
    )
    ready_queue: list[tuple[int, int]] = []
    for slot in slots:
        while release_queue and release_queue[0][0] <= slot:
            _, source = heapq.heappop(release_queue)
            heapq.heappush(
                ready_queue,
                (-(-(served[source] + 1) * period // shares[source]), source),
            )
        _, source = heapq.heappop(ready_queue)
        yield source, served[source], slot
        served[source] += 1
        heapq.heappush(
            release_queue, (served[source] * period // shares[source], source)
        )


def build_distributed_schedule(
    spark: SparkSession, shares: Sequence[int], num_slots: int, chunk_size: int
) -> DataFrame:
    """Schedule the first ``num_slots`` slots in parallel, in chunks of ``chunk_size`` slots.

    Returns one row per slot: ``member`` (index into ``shares``), ``turn`` (block index) and ``place`` (slot).
    """

    def get_chunk_slots(chunk: int) -> range:
        return range(chunk * chunk_size, min((chunk + 1) * chunk_size, num_slots))

    def emit_next_chunk_backlogs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in batch["stretch"].to_pylist():
                backlog_rows = [
                    (chunk + 1, *row)
                    for row in _iter_min_backlogs(shares, get_chunk_slots(chunk))
                ]
                yield pa.record_batch(
                    list(map(pa.array, zip(*backlog_rows))),
                    names=_MIN_BACKLOG_SCHEMA.names,
                )

    def schedule_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, backlog_rows in zip(
                batch["stretch"].to_pylist(), batch["rooms"]
            ):
                slots = get_chunk_slots(chunk)
                min_backlogs = {
                    row["member"]: row["room"] for row in backlog_rows.as_py() or ()
                }
                assignments = iter_pfair_schedule(
                    shares,
                    _count_served_before(shares, slots.start, min_backlogs),
                    slots,
                )
                yield pa.record_batch(
                    list(map(pa.array, zip(*assignments))), names=SCHEDULE_SCHEMA.names
                )

    num_chunks = -(-num_slots // chunk_size)
    num_partitions = min(num_chunks, spark.sparkContext.defaultParallelism)
    chunks = spark.range(0, num_chunks, 1, num_partitions).toDF("stretch")
    min_since_release = F.min("room").over(
        Window.partitionBy("member", "turn").orderBy("stretch")
    )
    chunk_backlogs = (
        chunks.mapInArrow(emit_next_chunk_backlogs, _MIN_BACKLOG_SCHEMA)
        .withColumn("room", min_since_release)
        .groupBy("stretch")
        .agg(collect_list(struct("member", "room")).alias("rooms"))
    )
    return (
        chunks.join(chunk_backlogs, "stretch", "left")
        .repartition(num_partitions)
        .mapInArrow(schedule_chunks, SCHEDULE_SCHEMA)
    )


def _count_released_before(shares: Sequence[int], slot: int) -> list[int]:
    period = sum(shares)
    return [-(-slot * share // period) for share in shares]


def _iter_min_backlogs(
    shares: Sequence[int], slots: range
) -> Iterator[tuple[int, int, int]]:
    """Yield (source, block, minimum backlog) for each source's latest block released by the end of ``slots``.

    The minimum is taken over the part of ``slots`` from that block's release onward.
    """
    period = sum(shares)
    start_counts = _count_released_before(shares, slots.start)
    end_counts = _count_released_before(shares, slots.stop)
    backlog_deltas = [-1] * len(slots)
    backlog_deltas[0] += sum(start_counts) - slots.start
    for source, share in enumerate(shares):
        for block in range(start_counts[source], end_counts[source]):
            backlog_deltas[block * period // share - slots.start] += 1
    suffix_min = list(accumulate(reversed(list(accumulate(backlog_deltas))), min))[::-1]
    for source, share in enumerate(shares):
        block = end_counts[source] - 1
        yield source, block, suffix_min[max(block * period // share - slots.start, 0)]


def _count_served_before(
    shares: Sequence[int], slot: int, min_backlogs: dict[int, int]
) -> list[int]:
    """Count each source's blocks scheduled before ``slot``, given the minimum backlog since its latest release."""
    period = sum(shares)
    served = _count_released_before(shares, slot)
    by_deadline = sorted(
        (-(-served[source] * period // shares[source]), source)
        for source in min_backlogs
    )
    occupied = bytearray(len(shares))
    for _, source in reversed(by_deadline):
        if (free_index := occupied.rfind(0, 0, min_backlogs[source])) >= 0:
            occupied[free_index] = 1
            served[source] -= 1
    return served
