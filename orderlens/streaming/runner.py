"""Helpers for reading Parquet file streams and running checkpointed streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from orderlens.session import materialize_as_table
from orderlens.sources.parquet import create_file_stream_reader


@dataclass(frozen=True)
class TriggerOptions:
    """Maximum files per micro-batch and the trigger interval, such as ``"5 minutes"``.

    Without an ``interval``, the stream processes all available data and stops.
    """

    files_per_trigger: int = 1_000
    interval: str | None = None


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    trigger_options: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Read the Parquet files arriving in a directory as a streaming DataFrame."""
    return (
        create_file_stream_reader(spark, trigger_options.files_per_trigger)
        .schema(schema)
        .parquet(input_dir)
    )


def start_stream(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    storage: str,
    name: str,
    trigger_options: TriggerOptions = TriggerOptions(),
) -> StreamingQuery:
    """Pass each micro-batch's new and updated rows to ``process_batch``, resuming from the checkpoint.

    The last micro-batch is replayed after a crash, so ``process_batch`` must be idempotent.
    """
    writer = df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{storage}/progress/{name}"
    )
    trigger = (
        {"processingTime": trigger_options.interval}
        if trigger_options.interval
        else {"availableNow": True}
    )
    return writer.foreachBatch(process_batch).trigger(**trigger).start()


def split_randomly(df: DataFrame, num_chunks: int = 3) -> list[DataFrame]:
    """Split a DataFrame into chunks by row hash in a single pass, without grouping by time, customer or order."""
    chunk_id = pmod(xxhash64(*df.columns), lit(num_chunks))
    partitioned_df = materialize_as_table(
        df.withColumn("piece", chunk_id), partition_by="piece"
    )
    return [
        partitioned_df.filter(col("piece") == i).drop("piece")
        for i in range(num_chunks)
    ]


def replay(
    chunks: Iterable[DataFrame],
    input_dir: str,
    start_query: Callable[[], StreamingQuery],
) -> None:
    """Backfill a streaming job from stored rows. The query stops after each chunk and resumes for the next."""
    for chunk in chunks:
        chunk.write.parquet(input_dir, mode="append")
        start_query().awaitTermination()
