"""Run a function over the texts of a table in bounded slices, beside columns that it carries along."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

SLICE_BYTES = 512 << 10


def release_memory() -> None:
    """Give freed memory back to the system; Python workers live on after a task, often idle."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``slice_bytes`` of text each; one longer text is a slice of its own."""
    sizes = texts.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(sizes.buffers()[1], np.int64)[sizes.offset : sizes.offset + len(sizes) + 1] if len(sizes) else np.zeros(1, np.int64)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + slice_bytes, "right")) - 1)
        yield row, end
        row = end


def map_texts(docs: DataFrame, text_column: str, keep: list[str], fields: str,
              prepare: Callable[[], Callable[[pa.Array], list[pa.Array]]], slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """``row`` (a struct of the ``keep`` columns) and ``fields``, computed from each row's text.

    ``prepare`` runs once in each task and returns the function that turns a slice of texts into one
    array per field. Carried columns sit in a struct, so their names can't clash with the fields.
    """
    inside = text_column in keep
    columns = [F.struct(*[docs[c].alias(c) for c in keep] or [F.lit(True).alias("any")]).alias("row")]
    source = docs.select(*columns, *([] if inside else [docs[text_column].alias("text")]))
    schema = StructType([StructField("row", source.schema["row"].dataType), *StructType.fromDDL(fields)])
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for batch in batches:
            rows = batch.column(0)
            texts = rows.field(keep.index(text_column)) if inside else batch.column(1)
            for row, end in slices(texts, slice_bytes):
                yield pa.RecordBatch.from_arrays([rows.slice(row, end - row), *compute(texts.slice(row, end - row))], names)
            pa.default_memory_pool().release_unused()
        del compute
        release_memory()

    return source.mapInArrow(run, schema)
