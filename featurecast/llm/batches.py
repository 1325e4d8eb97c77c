"""Helpers to run NumPy and Arrow code over a DataFrame's texts in batches of a few megabytes."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 2**20


def sanitize_text(col_name: str = "text") -> Column:
    """Cast a column to string, converting nulls to empty strings and replacing invalid UTF-8."""
    return F.make_valid_utf8(F.coalesce(F.col(col_name).cast("string"), F.lit("")))


def map_batches(
    df: DataFrame, func: Callable[[Iterable], Iterable], schema: StructType | str
) -> DataFrame:
    """Apply ``mapInArrow`` after cleaning the ``text`` column with ``sanitize_text``."""
    return df.withColumn("text", sanitize_text()).mapInArrow(func, schema)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices of whole rows with about ``slice_bytes`` of text each, to bound memory usage."""
    for batch in batches:
        sizes = pc.binary_length(batch.column("text")).to_numpy()
        for start, stop in chunk_by_size(sizes, slice_bytes):
            yield batch.slice(start, stop - start)
    release_memory()


def release_memory() -> None:
    """Release unused Arrow memory, so reused workers don't retain their peak in later stages."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def chunk_by_size(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges, each no larger than ``target_size`` plus its first item."""
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // target_size, prepend=-1))
    return pairwise([*starts.tolist(), len(sizes)])


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Sequence],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Replace ``text`` with the columns in ``schema``, computed from the texts by ``func``."""
    added_schema = StructType.fromDDL(schema)
    arrow_types = to_arrow_schema(added_schema).types
    output_schema = StructType([*df.drop("text").schema, *added_schema])
    names = output_schema.names

    def process_batches(batches):
        for batch in slice_text_batches(batches, slice_bytes):
            computed = zip(func(batch.column("text")), arrow_types, strict=True)
            columns = [pa.array(values, arrow_type) for values, arrow_type in computed]
            yield pa.record_batch(
                [*batch.drop_columns("text").columns, *columns], names
            )

    return map_batches(df, process_batches, output_schema)
