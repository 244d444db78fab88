"""Content hashing, duplicate detection and per-source snapshot versioning for ingested files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    lower,
    max_by,
    octet_length,
    sha2,
    struct,
    when,
)

from orderlens.functions.text import file_extension, file_stem, slugify
from orderlens.operators.frames import prepare_lookup_join
from orderlens.operators.ordering import (
    add_cumulative_columns,
    add_sort_position,
    latest,
    total,
)
from orderlens.schemas import SOURCE_KEY
from orderlens.session import materialize


def with_source_key(files: DataFrame) -> DataFrame:
    """Add the three source key columns, normalized from the file and feed names."""
    file_name = col("file_name")
    return files.withColumns(
        {
            "source_name": lower(file_stem(file_name)),
            "extension": file_extension(file_name),
            "feed_slug": slugify(col("feed_name")),
        }
    )


def compute_file_digests(files: DataFrame) -> DataFrame:
    """Return each file's source key, ID, arrival time and SHA-256. ``content`` must be non-null and is dropped."""
    return with_source_key(files).select(
        *SOURCE_KEY, "file_id", "received_at", sha2("content", 256).alias("sha256")
    )


def build_manifest(files: DataFrame) -> DataFrame:
    """Return each file's size, its SHA-256 and the number of files with identical content."""
    hashed = materialize(
        files.select(
            "file_id",
            "file_name",
            octet_length("content").cast("long").alias("size_bytes"),
            sha2("content", 256).alias("sha256"),
        )
    )
    duplicate_hashes = (
        hashed.groupBy("sha256")
        .agg(count("sha256").alias("copies"))
        .filter(col("copies") > 1)
    )
    copy_count = when(col("sha256").isNotNull(), coalesce("copies", lit(1)))
    return hashed.join(prepare_lookup_join(duplicate_hashes), "sha256", "left").select(
        *hashed.columns, copy_count.alias("copies")
    )


def get_latest_files(digests: DataFrame) -> DataFrame:
    """Return the latest received file and the file count per source, breaking ties by highest ``file_id``."""
    non_key_cols = [name for name in digests.columns if name not in SOURCE_KEY]
    latest_file = max_by(struct(*non_key_cols), struct("received_at", "file_id"))
    sources = digests.groupBy(*SOURCE_KEY).agg(
        latest_file.alias("newest"), count("*").alias("file_count")
    )
    return sources.select(*SOURCE_KEY, "newest.*", "file_count")


def assign_snapshot_versions(
    digests: DataFrame, current_snapshots: DataFrame
) -> DataFrame:
    """Assign snapshot versions, starting a new one whenever a file differs from its source's previous file.

    Versioning resumes from ``current_snapshots``, which holds at most one previous result row per source.
    Adds ``is_new``, ``snapshot_no`` and ``snapshot_file_id`` (the file that created the snapshot).
    """
    file_history = current_snapshots.withColumn("arriving", lit(False)).unionByName(
        digests.withColumn("arriving", lit(True)), allowMissingColumns=True
    )
    sorted_files = add_sort_position(
        file_history, *SOURCE_KEY, "arriving", "received_at", "file_id"
    )
    with_change_flag = add_cumulative_columns(
        sorted_files, SOURCE_KEY, previous=latest(col("sha256"))
    ).withColumn("is_new", ~col("sha256").eqNullSafe(col("previous")))
    versions = add_cumulative_columns(
        materialize(with_change_flag),
        SOURCE_KEY,
        inclusive=True,
        snapshot_no=total(coalesce("snapshot_no", col("is_new").cast("int"))),
        snapshot_file_id=latest(
            coalesce("snapshot_file_id", when(col("is_new"), col("file_id")))
        ),
    )
    return versions.filter("arriving").select(
        *digests.columns, "is_new", col("snapshot_no").cast("int"), "snapshot_file_id"
    )
