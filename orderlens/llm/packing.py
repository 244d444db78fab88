"""Pack tokenized documents into as few fixed-length training sequences as possible.

Only the histogram of piece lengths is collected to the driver. The configuration linear program turns it
into runs of sequences with the same layout, and the nth piece of each length fills the nth slot for it::

    placed = pack_pieces(tokenize_and_split(documents, TokenizerFile(), end_id=2))
    assemble_sequences(placed).write.parquet(target)

Token ids are stored as binary: unsigned 32-bit integers, little-endian.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    inline,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from orderlens.llm.configurations import Configuration, round_solution, solve_relaxation
from orderlens.llm.rows import TextAnnotator, annotate, deduplicate_by_id
from orderlens.llm.tokenizer import TokenizerFile
from orderlens.operators.frames import literal_rows, repartition_small_input
from orderlens.operators.ordering import (
    add_cumulative_columns,
    add_sort_position,
    total,
)
from orderlens.schemas import BINARY, INT, LONG, record
from orderlens.session import materialize_as_table

SEQUENCE_TOKENS = 1024

_PIECE_SCHEMA = record(piece=INT, start=LONG, length=LONG, ids=BINARY)
_PLACEMENT_RUN_SCHEMA = record(
    length=LONG,
    first_rank=LONG,
    places=LONG,
    per_sequence=LONG,
    first_sequence=LONG,
    first_offset=LONG,
)


def tokenize_and_split(
    documents: DataFrame,
    tokenizer: TokenizerFile,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split documents longer than ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, zero-based ``piece``, ``start`` (token offset in the document),
    ``length`` and ``ids``. Every piece after the first has ``capacity`` tokens. Null or empty text yields only
    ``end_id``. Rows with a null id are dropped, the rest are deduplicated by id, and other columns are ignored.
    """

    def make_splitter() -> TextAnnotator:
        encode = tokenizer.encoder()

        def split_text(text: str) -> tuple:
            ids = encode(text).astype("<u4").tobytes() + end_id.to_bytes(4, "little")
            num_tokens = len(ids) // 4
            spans = pairwise(
                [0, *range((num_tokens - 1) % capacity + 1, num_tokens + 1, capacity)]
            )
            return (
                [
                    (piece, start, end - start, ids[4 * start : 4 * end])
                    for piece, (start, end) in enumerate(spans)
                ],
            )

        return split_text

    projected = documents.select(
        col(id_col).alias("doc_id"), col(text_col).alias("text")
    )
    texts = repartition_small_input(deduplicate_by_id(projected, "doc_id"))
    return annotate(
        texts, "text", record(pieces=ArrayType(_PIECE_SCHEMA)), make_splitter
    ).select("doc_id", inline("pieces"))


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece a ``sequence_id`` and a token ``offset`` in that sequence, both from 0 without gaps.

    ``pieces`` must have one row per (``doc_id``, ``piece``), with a ``length`` from 1 to ``capacity``. Pieces of
    equal length are ordered by a hash of that key, so the result does not depend on partitioning. Ranking
    for a frequent length is spread across many tasks. Empty input gives an empty result. Existing
    ``sequence_id`` and ``offset`` columns are replaced; other columns pass through.
    """
    materialized = materialize_as_table(pieces.drop("sequence_id", "offset"))
    key_cols = ["doc_id", "piece"]
    piece_lengths = materialized.select(*key_cols, col("length").cast("long"))

    demand = np.zeros(capacity + 1, np.int64)
    valid_length = when(col("length").between(1, capacity), col("length"))
    for length, count in piece_lengths.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(
                f"{count} pieces do not have a length from 1 to {capacity}"
            )
        demand[length] = count
    # The runs are few enough to broadcast: the solver produces a bounded number of configurations per length.
    runs = literal_rows(
        pieces.sparkSession,
        _PLACEMENT_RUN_SCHEMA,
        _runs(round_solution(solve_relaxation(demand), demand)),
    )

    ordered = add_sort_position(
        piece_lengths.withColumn("draw", xxhash64(*key_cols)),
        "length",
        "draw",
        *key_cols,
    )
    ranked = add_cumulative_columns(ordered, ["length"], rank=total(lit(1)))
    index_in_run = col("rank") - col("first_rank")
    placements = (
        ranked.join(broadcast(runs), "length")
        .filter((index_in_run >= 0) & (index_in_run < col("places")))
        .select(
            *key_cols,
            expr("first_sequence + (rank - first_rank) div per_sequence").alias(
                "sequence_id"
            ),
            (
                col("first_offset") + index_in_run % col("per_sequence") * col("length")
            ).alias("offset"),
        )
    )
    return materialized.join(placements.hint("shuffle_hash"), key_cols)


def _runs(sequence_counts: Mapping[Configuration, int]) -> Iterator[dict[str, int]]:
    """Yield one run per configuration and piece length, mapping a range of ranks to sequences and offsets."""
    next_rank: Counter[int] = Counter()
    next_sequence = 0
    for configuration, count in sorted(sequence_counts.items()):
        offset = 0
        for length, per_sequence in Counter(configuration).items():
            yield dict(
                zip(
                    _PLACEMENT_RUN_SCHEMA.names,
                    (
                        length,
                        next_rank[length],
                        count * per_sequence,
                        per_sequence,
                        next_sequence,
                        offset,
                    ),
                )
            )
            next_rank[length] += count * per_sequence
            offset += length * per_sequence
        next_sequence += count


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, ``length``, and its pieces' ``doc_ids`` and ``offsets`` in order."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed_pieces.groupBy("sequence_id").agg(
        pieces.alias("pieces"), F.sum("length").alias("length")
    )
    return sequences.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        "length",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )
