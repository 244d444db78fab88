"""Parquet tables with atomic commits, so interrupted or retried jobs never expose partial writes.

Spark writes each attempt at a numbered *part* to a separate directory, and an empty marker file
then commits it::

    <table>/part=3/attempt=1/...    interrupted, never read
    <table>/part=3/attempt=2/...
    <table>/_commits/3.2

Files are never overwritten, renamed or deleted, so concurrent reads are safe and object stores need no
special handling. Each table supports one writer at a time.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import StructType

from orderlens.operators.alignment import conform_to_schema
from orderlens.operators.frames import first_per_key, literal_rows
from orderlens.schemas import INT, LONG, record
from orderlens.session import scratch_folder
from orderlens.sources.filesystem import create_marker, list_dir

logger = logging.getLogger(__name__)

# Hex hashes make up most of a stored line. Zstandard halves their size, while Snappy does not reduce it.
_COMPRESSION = "zstd"


@dataclass(frozen=True)
class StagedPart:
    """Identifies one write attempt for a part."""

    part: int
    attempt: int


class PartitionedTable:
    """A table that is the union of its committed parts."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = list(partition_by)

    def parts(self) -> list[int]:
        """Return the committed part numbers in ascending order."""
        return list(self._commits())

    def next_part(self) -> int:
        """Return the highest committed part number plus one, or 1 if there are no commits."""
        return max(self.parts(), default=0) + 1

    def draft(self, rows: DataFrame, part: int) -> StagedPart:
        """Stage a new attempt for a part. It is invisible to readers until committed."""
        staged = StagedPart(
            part, len(list_dir(self.spark, f"{self.path}/part={part}")) + 1
        )
        needs_rebalance = self._is_scattered(rows)
        rows = conform_to_schema(rows, self.schema)
        if needs_rebalance:
            # Rebalance to avoid small files and to split partitions that are too large for one task.
            rows = rows.hint("rebalance", *self.partition_by)
        rows.write.partitionBy(*self.partition_by).parquet(
            self._folder(staged), compression=_COMPRESSION
        )
        return staged

    def commit(self, staged: StagedPart) -> None:
        """Commit a staged attempt as the current version of its part."""
        create_marker(
            self.spark, f"{self.path}/_commits/{staged.part}.{staged.attempt}"
        )

    def put(self, rows: DataFrame, part: int) -> None:
        """Write and commit a part, replacing any previous version."""
        self.commit(self.draft(rows, part))

    def append(self, rows: DataFrame) -> int:
        """Write the next part and return its number."""
        part = self.next_part()
        self.put(rows, part)
        return part

    def read(
        self, parts: Iterable[int] | None = None, numbered: bool = False
    ) -> DataFrame:
        """Read the latest commit of the given parts (default: all). ``numbered`` adds the ``part`` column."""
        commits = self._commits()
        selected_parts = commits if parts is None else set(parts)
        schema = record(self.schema, part=LONG, attempt=INT)
        if paths := [
            self._folder(staged)
            for part, staged in commits.items()
            if part in selected_parts
        ]:
            df = (
                self.spark.read.schema(schema)
                .option("basePath", self.path)
                .parquet(*paths)
            )
        else:
            df = literal_rows(self.spark, schema)
        return df.select(*self.schema.names, *(["part"] if numbered else []))

    def folders_besides(self, parts: Collection[int], max_part: int) -> list[str]:
        """List attempt directories through ``max_part``, excluding the current versions of ``parts``."""

        def list_partition_values(directory: str) -> list[int]:
            return sorted(
                int(name.partition("=")[2])
                for name in list_dir(self.spark, directory)
                if "=" in name
            )

        retained = [staged for part, staged in self._commits().items() if part in parts]
        attempts = (
            StagedPart(part, n)
            for part in list_partition_values(self.path)
            for n in list_partition_values(f"{self.path}/part={part}")
        )
        return [
            self._folder(staged)
            for staged in attempts
            if staged.part <= max_part and staged not in retained
        ]

    def _is_scattered(self, rows: DataFrame) -> bool:
        """Return whether every task may contain rows for every output partition."""
        return bool(self.partition_by)

    def _commits(self) -> dict[int, StagedPart]:
        markers = sorted(
            tuple(map(int, name.split(".")))
            for name in list_dir(self.spark, f"{self.path}/_commits")
        )
        return {part: StagedPart(part, attempt) for part, attempt in markers}

    def _folder(self, staged: StagedPart) -> str:
        return f"{self.path}/part={staged.part}/attempt={staged.attempt}"


class OverwriteTable:
    """A full-refresh table. The previous version stays readable until the new one is committed."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._versions = PartitionedTable(spark, path, schema)

    def replace(self, rows: DataFrame) -> int:
        """Replace the table's contents with ``rows`` and return the number of rows written."""
        self._versions.append(rows)
        return self.read().count()

    def read(self) -> DataFrame:
        """Read the latest committed version."""
        return self._versions.read(self._versions.parts()[-1:])


class UpsertTable:
    """A merge-on-read table with one row per key, whose upserts write only the changed rows.

    Reads select the latest row for each key. Every ``COMPACT_EVERY``-th upsert compacts the whole table,
    which limits the number of parts to merge.
    """

    COMPACT_EVERY = 16

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
    ):
        self._changes = PartitionedTable(spark, path, schema)
        self._keys = list(keys)

    def upsert(self, rows: DataFrame) -> None:
        """Insert or replace rows by key. This operation is idempotent."""
        part = self._changes.next_part()
        if part % self.COMPACT_EVERY == 0:
            updates = conform_to_schema(rows, self._changes.schema).withColumn(
                "part", lit(part)
            )
            rows = self._newest(
                self._changes.read(self._live_parts(), numbered=True).unionByName(
                    updates
                )
            )
        self._changes.put(rows, part)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        parts = self._live_parts()
        return (
            self._newest(self._changes.read(parts, numbered=True))
            if len(parts) > 1
            else self._changes.read(parts)
        )

    def _live_parts(self) -> range:
        last_part = self._changes.next_part() - 1
        return range(max(last_part - last_part % self.COMPACT_EVERY, 1), last_part + 1)

    def _newest(self, rows: DataFrame) -> DataFrame:
        return first_per_key(rows, self._keys, [desc("part")]).drop("part")


def save_report(rows: DataFrame, name: str) -> DataFrame:
    """Write a result to a new table in shared scratch space, log its path, and read it back."""
    path = scratch_folder(rows.sparkSession, name)
    table = OverwriteTable(rows.sparkSession, path, rows.schema)
    logger.info("stored %d rows at %s", table.replace(rows), path)
    return table.read()
