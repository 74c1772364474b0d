"""Run vectorized text processing over a DataFrame inside Spark tasks."""

from collections.abc import Callable, Iterator, Mapping
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, coalesce, col, inline, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from formtide.llm.arrays import to_binary_array
from formtide.llm.texts import TextBlock, text_blocks

Built = TypeVar("Built")

_MAX_SLICES, _MIN_SLICE_VALUES = 4_096, 16


def to_utf8_bytes(text: str | Column) -> Column:
    """Cast a text column to UTF-8 bytes, replacing nulls with empty bytes."""
    text = col(text) if isinstance(text, str) else text
    return coalesce(text.cast("binary"), lit(b""))


def with_text_columns(
    df: DataFrame,
    text_col: str,
    schema: str,
    block_fn: Callable[[TextBlock], Mapping[str, Any]],
) -> DataFrame:
    """Add the columns in ``schema``, computed by applying ``block_fn`` to each text block.

    Only the text column is sent to Python, and there is no shuffle. Input columns with the same
    name as a new column are dropped.
    """
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(output_schema))

    @arrow_udf(output_schema)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for values in map(block_fn, text_blocks(batch)):
                arrays = [pa.array(values[field.name], field.type) for field in fields]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Wrap the UDF in a generator so that a downstream filter cannot make Spark evaluate it twice.
    return df.drop(*output_schema.names).select(
        "*", inline(array(compute_columns(to_utf8_bytes(text_col))))
    )


def iter_text_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[TextBlock]:
    """Yield the ``text`` column of a task's batches in blocks of bounded size."""
    return (block for batch in batches for block in text_blocks(batch["text"]))


def sum_over_partitions(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray | None],
    size: int,
    dtype: type = np.float64,
) -> np.ndarray:
    """Apply ``partition_fn`` to each partition and sum the results element-wise.

    ``partition_fn`` returns an array of length ``size``, or None to skip the partition. Arrays are
    cast to ``dtype`` and shuffled in slices, and each slice is summed incrementally. The driver
    collects a single array regardless of the number of partitions.
    """
    offsets = np.append(
        np.arange(0, size, max(_MIN_SLICE_VALUES, size // _MAX_SLICES + 1)), size
    )
    schema = "slice long, values binary"

    def emit_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (values := partition_fn(batches)) is not None:
            slices = to_binary_array(values.astype(dtype), offsets).cast(pa.binary())
            yield pa.record_batch({"slice": np.arange(len(slices)), "values": slices})

    def sum_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            values = (
                TextBlock.of(batch["values"]).data.view(dtype).reshape(len(batch), -1)
            )
            total += values.sum(axis=0, dtype=np.float64)
        yield pa.record_batch(
            {"slice": batch["slice"][:1], "values": [total.tobytes()]}
        )

    sums = (
        df.mapInArrow(emit_slices, schema)
        .groupBy("slice")
        .applyInArrow(sum_slices, schema)
        .toArrow()
    )
    if not len(sums):
        return np.zeros(size)
    return TextBlock.of(sums.sort_by("slice")["values"].combine_chunks()).data.view(
        np.float64
    )


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], Built]
) -> Callable[[], Built]:
    """Return a getter for an object that is built once per Python worker and reused by tasks."""
    broadcast = spark.sparkContext.broadcast({"recipe": cloudpickle.dumps(factory)})

    def get_or_create() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = cloudpickle.loads(cache["recipe"])()
        return cache["built"]

    return get_or_create
