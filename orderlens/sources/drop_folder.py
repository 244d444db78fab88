"""List, read and write files in the drop folder that shops upload to.

In a *plain* folder, files are stored at ``<feed name>/<file name>`` and ``received_at`` is the modification
time. Every file is included regardless of name or size, and an overwritten file is treated as new.

A folder with *receipts* (a metadata manifest) supports what a file system cannot: duplicate names, arbitrary
names and timestamps, and uploads with null content. Content is stored at ``files/<delivery>/<file_id>``,
and ``receipts.parquet`` is written last so that partially written files are never read.

With either layout, jobs filter a listing and read only the selected files with :func:`with_content`. Content
is read directly by the task that hashes or parses it, so it is never shuffled.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    concat,
    concat_ws,
    count,
    element_at,
    lit,
    octet_length,
    split,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from orderlens.errors import MissingSourceError
from orderlens.operators.frames import literal_column
from orderlens.schemas import (
    BINARY,
    FILE_METADATA_SCHEMA,
    LONG,
    STRING,
    TIMESTAMP_NTZ,
    record,
)
from orderlens.session import materialize
from orderlens.sources.filesystem import exists, list_dir, qualify_path
from orderlens.sources.parquet import create_file_stream_reader

LISTED_FILE_SCHEMA = record(
    FILE_METADATA_SCHEMA,
    size_bytes=LONG,
    location=record(folder=STRING, path=STRING, modified_ns=LONG),
)
"""File metadata without content. ``size_bytes`` is null for an upload with null content."""

_RECEIPT_SCHEMA = record(FILE_METADATA_SCHEMA, delivery=STRING, size_bytes=LONG)
_FILE_STATUS_SCHEMA = record(
    path=STRING, size_bytes=LONG, modified_ns=LONG, received_at=TIMESTAMP_NTZ
)
_BYTES_PER_TASK = 16 * 1024 * 1024


class DropFolder:
    """Lists the files in a drop folder as ``LISTED_FILE_SCHEMA`` rows, in batch or streaming mode."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._uri = qualify_path(spark, path, escaped=True).replace(
            "s3a://", "s3://", 1
        )
        self._receipts = f"{path}/receipts.parquet"

    def deliver(self, files_df: DataFrame) -> None:
        """Write ``DELIVERED_FILE_SCHEMA`` rows as files from the executors, then append their receipts."""
        delivery_id = uuid.uuid4().hex
        target_uri = f"{self._uri}/files/{delivery_id}"

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filesystem, target_dir = FileSystem.from_uri(target_uri)
            filesystem.create_dir(target_dir)
            for batch in batches:
                for file in batch.select(["file_id", "content"]).to_pylist():
                    if file["content"]:
                        # Task attempts may run concurrently, so each writes to a unique temporary path first.
                        temp_path = f"{target_dir}/_{uuid.uuid4().hex}"
                        with filesystem.open_output_stream(temp_path) as stream:
                            stream.write(file["content"])
                        filesystem.move(temp_path, f"{target_dir}/{file['file_id']}")
                yield batch.drop_columns("content")

        delivery_df = files_df.withColumns(
            {
                "delivery": lit(delivery_id),
                "size_bytes": octet_length("content").cast(LONG),
            }
        )
        receipts_df = delivery_df.select(*_RECEIPT_SCHEMA.names, "content").mapInArrow(
            write_files, _RECEIPT_SCHEMA
        )
        receipts_df.write.parquet(self._receipts, mode="append")

    def has_receipts(self) -> bool:
        """Return whether the folder has receipts. Raise if the folder does not exist."""
        if not exists(self.spark, self.path):
            raise MissingSourceError(f"there is no drop folder at {self.path}")
        return exists(self.spark, self._receipts)

    def listing(self) -> DataFrame:
        """List all files currently in the folder without opening them."""
        if self.has_receipts():
            return self._from_receipts(
                self.spark.read.schema(_RECEIPT_SCHEMA).parquet(self._receipts)
            )
        path_parts = split(concat(lit(f"{self.path.rstrip('/')}/"), "path"), "/")
        metadata_columns = {
            "file_id": xxhash64("path", "modified_ns", "size_bytes"),
            "file_name": element_at(path_parts, -1),
            "feed_name": element_at(path_parts, -2),
        }
        return materialize(self._located(self._walk().withColumns(metadata_columns)))

    def arrivals(self, files_per_trigger: int) -> DataFrame:
        """Return the file listing as a streaming DataFrame. Requires a folder with receipts."""
        reader = create_file_stream_reader(self.spark, files_per_trigger)
        return self._from_receipts(
            reader.schema(_RECEIPT_SCHEMA).parquet(self._receipts)
        )

    def _walk(self) -> DataFrame:
        """List all files recursively, distributing the feed directories across tasks."""
        uri = self._uri
        schema = to_arrow_schema(_FILE_STATUS_SCHEMA)

        def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filesystem, root = FileSystem.from_uri(uri)
            for name in (
                name for batch in batches for name in batch["name"].to_pylist()
            ):
                info = filesystem.get_file_info(f"{root}/{name}")
                is_dir = info.type == FileType.Directory
                entries = (
                    filesystem.get_file_info(FileSelector(info.path, recursive=True))
                    if is_dir
                    else [info]
                )
                statuses = (
                    (
                        file.path.removeprefix(f"{root}/"),
                        file.size,
                        file.mtime_ns,
                        file.mtime_ns // 1000,
                    )
                    for file in entries
                    if file.is_file
                )
                yield pa.RecordBatch.from_pylist(
                    [dict(zip(schema.names, values)) for values in statuses], schema
                )

        feeds_df = literal_column(
            self.spark, "name", STRING, list_dir(self.spark, self.path)
        )
        return feeds_df.mapInArrow(list_files, _FILE_STATUS_SCHEMA)

    def _from_receipts(self, receipts_df: DataFrame) -> DataFrame:
        path = concat_ws("/", lit("files"), "delivery", "file_id")
        return self._located(
            receipts_df.withColumns({"path": path, "modified_ns": lit(None).cast(LONG)})
        )

    def _located(self, files_df: DataFrame) -> DataFrame:
        location = struct(lit(self._uri).alias("folder"), "path", "modified_ns")
        return files_df.withColumn("location", location).select(
            *LISTED_FILE_SCHEMA.names
        )


def with_content(listing_df: DataFrame, lenient: bool = False) -> DataFrame:
    """Read the listed files, replacing the ``location`` column with ``content``.

    A file modified or deleted since it was listed fails the job, which is safe to retry. If
    ``lenient`` is set, its content is null instead.
    """

    @arrow_udf(BINARY)
    def read_content_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        fs_cache: dict[str, tuple[FileSystem, str]] = {}

        def read_file(
            size: int, folder: str, path: str, modified_ns: int | None
        ) -> bytes | None:
            filesystem, root = fs_cache.get(folder) or fs_cache.setdefault(
                folder, FileSystem.from_uri(folder)
            )
            try:
                with filesystem.open_input_stream(
                    f"{root}/{path}", compression=None
                ) as stream:
                    data = stream.read()
                if len(data) != size or modified_ns not in (
                    None,
                    filesystem.get_file_info(f"{root}/{path}").mtime_ns,
                ):
                    raise FileNotFoundError(
                        f"{folder}/{path} has been overwritten since it was listed"
                    )
            except FileNotFoundError:
                if lenient:
                    return None
                raise
            return data

        for sizes, locations in batches:
            for size, location in zip(sizes.to_pylist(), locations.to_pylist()):
                empty_content = None if size is None else b""
                yield pa.array(
                    [read_file(size, **location) if size else empty_content],
                    pa.binary(),
                )

    file_count, total_bytes = listing_df.agg(count("*"), F.sum("size_bytes")).first()
    num_partitions = max(
        min(file_count, listing_df.sparkSession.sparkContext.defaultParallelism),
        (total_bytes or 0) // _BYTES_PER_TASK,
        1,
    )
    return (
        listing_df.repartition(num_partitions)
        .withColumn("content", read_content_udf("size_bytes", "location"))
        .drop("location")
    )
