"""Running Arrow and NumPy code in Spark tasks, on pieces of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 4 << 20

Batches = Iterable[pa.RecordBatch]
Columns = Sequence[pa.Array | np.ndarray | Sequence]


def map_batches(
    rows: DataFrame, work: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """``mapInArrow`` for code that yields bare columns, which are given the types of ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in work(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        # Spark keeps its Python workers between tasks, and Arrow would keep their peak memory.
        pa.default_memory_pool().release_unused()

    run.__name__ = work.__name__
    return rows.mapInArrow(run, schema)


def slice_batches(
    batches: Batches, column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows with about ``size`` bytes in a column without nulls."""
    for batch in batches:
        run_of_row = np.cumsum(pc.binary_length(batch[column]).to_numpy()) // size
        starts = np.flatnonzero(np.diff(run_of_row, prepend=-1))
        for start, stop in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, stop - start)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Texts in UTF-8. On bytes, ``lower``, ``split`` and ``strip`` know only ASCII."""
    return texts.cast(pa.binary()).to_pylist()


def to_list_array(
    values: pa.Array | np.ndarray, lengths: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """Consecutive runs of ``values`` as one list each."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)
