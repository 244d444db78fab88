"""Row-level helpers for text annotation, deduplication, bounded sampling and vector-to-matrix conversion."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    forall,
    lit,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from orderlens.operators.frames import first_per_key

_TEXTS_PER_SLICE = 256
_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 * 1024 * 1024

TextAnnotator = Callable[[str], tuple]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size limit on the session, unless one is already configured.

    Several copies of each text batch are held off-heap, in the JVM and in Python. The setting must
    persist after this call because plans are evaluated lazily; it does not affect results.
    """
    if spark.conf.get(_BATCH_LIMIT, None) is None:
        spark.conf.set(_BATCH_LIMIT, _BATCH_BYTES)


def encode_utf8(text_col: str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    return coalesce(col(text_col).cast("string"), lit("")).cast("binary")


def annotate(
    documents: DataFrame,
    text_col: str,
    schema: StructType,
    make_annotator: Callable[[], TextAnnotator],
) -> DataFrame:
    """Add the columns of ``schema``, computed from each full text, replacing any with the same names.

    ``make_annotator`` is called once per non-empty task and returns a function that maps a text to its column
    values. Null text is treated as empty, and invalid UTF-8 is decoded as U+FFFD. Only the text column is
    sent to Python, in batches capped by :func:`limit_arrow_batch_size`.
    """
    limit_arrow_batch_size(documents.sparkSession)
    arrow_type = to_arrow_type(schema)

    @arrow_udf(schema)
    def annotate_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        annotator = None
        for batch in batches:
            annotator = annotator or make_annotator()
            for start in range(0, len(batch), _TEXTS_PER_SLICE):
                texts = batch.slice(start, _TEXTS_PER_SLICE).to_pylist()
                yield pa.array(
                    [annotator(text.decode(errors="replace")) for text in texts],
                    arrow_type,
                )

    # The explode blocks predicate pushdown, so filtering on an output column cannot re-evaluate the UDF.
    struct_col = schema.names[0]
    annotated = documents.withColumn(
        struct_col, explode(array(annotate_batches(encode_utf8(text_col))))
    )
    return annotated.withColumns({name: col(struct_col)[name] for name in schema.names})


def deduplicate_by_id(df: DataFrame, id_col: str) -> DataFrame:
    """Drop rows with a null id and keep one row per id, chosen deterministically by a hash of its values.

    Ids are nearly always unique already, so uniqueness is checked first using only the id column. Texts
    and vectors are shuffled only when there are duplicates.
    """
    df = df.where(col(id_col).isNotNull())
    if not df.groupBy(col(id_col).alias("id")).count().where(col("count") > 1).count():
        return df
    return first_per_key(df, [id_col], [xxhash64(to_json(struct("*")))])


def bounded_sample(df: DataFrame, max_rows: int, *keys: str) -> pa.Table:
    """Sample at most ``max_rows`` rows by a hash of ``keys``, so the result does not depend on partitioning."""
    return df.orderBy(xxhash64(*keys), *keys).limit(max_rows).toArrow()


def is_finite_vector(vector: Column) -> Column:
    """Check that a vector is non-null and has no null, NaN or infinite component."""
    return coalesce(
        forall(vector, lambda value: F.abs(value.cast("double")) < float("inf")),
        lit(False),
    )


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type, min_width: int = 1
) -> np.ndarray:
    """Convert Arrow lists to the rows of a matrix with at least ``min_width`` columns, zero-padding short lists."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=min_width)), dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix
