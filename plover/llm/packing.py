"""Pack tokenised documents into fixed-size training sequences, class by class.

Harmonic packing sorts pieces by the whole fraction of a sequence that they fill, and closes a
sequence of class ``k`` once it holds ``k`` pieces. Here documents are cut so that every piece fills
its fraction exactly: whole sequences first, then the halves, quarters, eighths and so on that make
up the rest. A full sequence therefore has no padding. Each task fills its own sequences, so
nothing is shuffled, and a rerun task gives the same sequences again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from plover.llm.rows import release_memory
from plover.llm.tokens import WordTokenizer

PIECES = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def cut_pieces(lengths: np.ndarray, capacity: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (piece length, document, start) for each class: all pieces of that length.

    ``capacity`` is a power of two. A document's longest pieces come first in its text.
    """
    whole = lengths // capacity
    documents = np.repeat(np.arange(len(lengths)), whole)
    first = np.repeat(np.cumsum(whole) - whole, whole)
    yield capacity, documents, (np.arange(len(documents)) - first) * capacity
    size = capacity // 2
    while size:
        documents = np.flatnonzero(lengths & size)
        yield size, documents, lengths[documents] // (2 * size) * (2 * size)
        size //= 2


def close_sequences(count: int, per_sequence: int, last: bool) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and place in it for as many of ``count`` equal pieces as fill whole sequences.

    With ``last``, the pieces left over form shorter sequences of 2, 4, 8, ... pieces.
    """
    full = count // per_sequence
    runs = [per_sequence] * full
    left = count - full * per_sequence if last else 0
    runs += [1 << bit for bit in reversed(range(left.bit_length())) if left >> bit & 1]
    sizes = np.array(runs, np.int64)
    sequence = np.repeat(np.arange(len(sizes)), sizes)
    return sequence, np.arange(len(sequence)) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def pack(docs: DataFrame, definition: str, end_id: int, capacity: int = 4096, id_column: str = "doc_id",
         text_column: str = "text") -> DataFrame:
    """Token pieces of all documents, each with its place in a training sequence.

    ``definition`` is the tokenizer's JSON text and ``end_id`` is put behind each document. Per
    piece: the document's id, ``start`` (its tokens before the piece), ``length``, ``ids``
    (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` within the sequence.
    A sequence is as long as its pieces: ``capacity`` ids, or a smaller power of two for the last
    ones of a task. A null or empty text is one piece that holds ``end_id``. Repeated rows are packed
    as often as they occur; null ids stay null; other columns are ignored.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    source = docs.select(docs[id_column].alias(id_column), docs[text_column].alias("text"))
    schema = f"`{id_column}` {source.schema[0].dataType.simpleString()}, {PIECES}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(definition)
        base = TaskContext.get().partitionId() << 33
        names = [id_column, "start", "length", "ids", "doc_tokens"]
        waiting: dict[int, pa.Table] = {}
        made = 0

        def placed(size: int, pieces: pa.Table, last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal made
            sequence, place = close_sequences(len(pieces), capacity // size, last)
            waiting[size] = pieces.slice(len(sequence))
            if len(sequence):
                rows = pieces.slice(0, len(sequence))
                rows = rows.append_column("sequence_id", pa.array(base + made + sequence))
                yield from rows.append_column("offset", pa.array(place * size)).to_batches()
                made += int(sequence[-1]) + 1

        for batch in batches:
            for row, end, ids, offsets in tokenizer.encode(batch.column(1)):
                ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
                offsets = offsets + np.arange(len(offsets))
                lengths = np.diff(offsets)
                keys = batch.column(0).slice(row, end - row)
                for size, documents, starts in cut_pieces(lengths, capacity):
                    if not len(documents):
                        continue
                    begins = (offsets[documents] + starts)[:, None]
                    rows = [ids[a:a + size].tobytes() for a in begins[:, 0].tolist()]
                    pieces = pa.table([keys.take(pa.array(documents)), pa.array(starts), pa.array(np.full(len(starts), size)),
                                       pa.array(rows, pa.binary()), pa.array(lengths[documents])], names)
                    if size in waiting:
                        pieces = pa.concat_tables([waiting[size], pieces])
                    yield from placed(size, pieces, last=False)
                pa.default_memory_pool().release_unused()
        for size in sorted(waiting, reverse=True):
            yield from placed(size, waiting[size], last=True)
        waiting.clear()
        del tokenizer
        release_memory()

    return source.mapInArrow(run, schema)
