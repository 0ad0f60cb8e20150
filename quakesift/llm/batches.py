"""Apply vectorized kernels to a text column in slices of about one megabyte."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 2**20


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Return consecutive row slices that each hold up to ``max_bytes`` of text, plus at most one extra row."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64)
    slice_ids = (np.cumsum(lengths) - lengths) // max_bytes
    boundaries = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(texts)]
    return map(slice, boundaries, boundaries[1:])


def slice_batches(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split a partition's batches into slices that hold about ``SLICE_BYTES`` of ``column``."""
    for batch in batches:
        yield from (batch[rows] for rows in slice_by_bytes(batch[column], SLICE_BYTES))
    _release_memory()


def _release_memory() -> None:
    """Release unused Arrow memory, since Python workers outlive their tasks and an executor keeps several pools."""
    pa.default_memory_pool().release_unused()


def apply_text_kernel(
    kernel: Callable[[pa.Array], Sequence], fields: str, slice_bytes: int = SLICE_BYTES
) -> Column:
    """Apply ``kernel`` to the ``text`` column, treating null as empty, and return a struct column.

    ``fields`` is the struct's DDL schema. ``kernel`` maps a slice of texts to one array per field.
    """
    struct_type = StructType.fromDDL(fields)
    schema = to_arrow_schema(struct_type)

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            outputs = (
                kernel(texts[rows]) for rows in slice_by_bytes(texts, slice_bytes)
            )
            yield pa.concat_arrays(
                [
                    pa.record_batch(list(out), schema=schema).to_struct_array()
                    for out in outputs
                ]
            )
        _release_memory()

    return F.arrow_udf(compute, struct_type)(
        F.coalesce(F.col("text").cast("string"), F.lit(""))
    )


def select_document_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Select ``doc_id`` and the fields of a struct column returned by ``apply_text_kernel``."""
    return docs.select(
        F.col("doc_id").cast("long"), struct_col.alias("computed")
    ).select("doc_id", "computed.*")
