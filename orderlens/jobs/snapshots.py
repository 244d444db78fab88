"""A byte-exact archive of delivered files. A snapshot is added only when a source's content changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from orderlens.operators.frames import first_per_key
from orderlens.operators.snapshots import compute_file_digests, assign_snapshot_versions
from orderlens.schemas import (
    BINARY,
    BOOLEAN,
    INT,
    LONG,
    SOURCE_KEY_SCHEMA,
    SOURCE_KEY,
    STRING,
    TIMESTAMP_NTZ,
    record,
)
from orderlens.session import materialize
from orderlens.sources.drop_folder import with_content
from orderlens.sources.tables import PartitionedTable

_FILE_DIGEST_SCHEMA = record(
    SOURCE_KEY_SCHEMA, file_id=LONG, received_at=TIMESTAMP_NTZ, sha256=STRING
)
SNAPSHOT_LOG_SCHEMA = record(
    _FILE_DIGEST_SCHEMA, is_new=BOOLEAN, snapshot_no=INT, snapshot_file_id=LONG
)
SNAPSHOT_SCHEMA = record(_FILE_DIGEST_SCHEMA, snapshot_no=INT, content=BINARY)


class SnapshotArchive:
    """Stores file snapshots for all sources, along with a log of every processed file."""

    def __init__(self, spark: SparkSession, storage: str):
        self._sightings = PartitionedTable(
            spark, f"{storage}/file_sightings", SNAPSHOT_LOG_SCHEMA
        )
        self._snapshots = PartitionedTable(
            spark, f"{storage}/file_snapshots", SNAPSHOT_SCHEMA
        )

    def record(self, file_listing: DataFrame) -> None:
        """Snapshot each file that differs from its source's previous file. Already logged files are not read."""
        snapshot_log = self.sightings()
        new_files = file_listing.filter(col("size_bytes").isNotNull()).join(
            snapshot_log, "file_id", "left_anti"
        )
        digests = materialize(compute_file_digests(with_content(new_files)))
        if digests.isEmpty():
            return
        latest_snapshots = first_per_key(
            snapshot_log.filter("is_new"), SOURCE_KEY, [desc("snapshot_no")]
        )
        log_entries = materialize(assign_snapshot_versions(digests, latest_snapshots))
        part = self._sightings.next_part()
        changed_files = log_entries.filter("is_new").join(
            file_listing.select("file_id", "size_bytes", "location"), "file_id"
        )
        self._snapshots.put(with_content(changed_files), part)
        self._sightings.put(log_entries, part)

    def sightings(self) -> DataFrame:
        """Return the snapshot log: each processed file, whether it created a snapshot, and the snapshot it maps to."""
        return self._sightings.read()

    def snapshots(self) -> DataFrame:
        """Return all snapshots with their source, hash, timestamp and content."""
        return self._snapshots.read(self._sightings.parts())
