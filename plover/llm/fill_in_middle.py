"""Fill-in-the-middle training texts, cut and rearranged with piece tables.

A document is a list of pieces, each a stretch of one of two immutable buffers: its text and the
marks. Cutting splits a piece, arranging permutes pieces, and the inverse permutation gives the
document back. Digests are fed piece by piece, and bytes are copied only when a text is written out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from plover.llm.rows import slices
from plover.llm.words import text_bytes

#: Marks in front of the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
PREFIX, SUFFIX, MIDDLE = range(3)
#: Order of the parts in each form of output.
FORMS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
TEXT, SENTINELS = range(2)
_LINE_FEED = 10


class Piece(NamedTuple):
    """Bytes ``start`` to ``end`` of a buffer: that of the text, or that of the marks."""

    buffer: int
    start: int
    end: int


def cut(pieces: list[Piece], place: int) -> tuple[list[Piece], list[Piece]]:
    """The pieces before and behind byte ``place`` of the document; a piece that spans it is split."""
    before = []
    for i, piece in enumerate(pieces):
        split = piece.start + place
        if split < piece.end:
            return [*before, piece._replace(end=split)], [piece._replace(start=split), *pieces[i + 1 :]]
        before.append(piece)
        place -= piece.end - piece.start
    return before, []


class Marks:
    """The buffer of the marks and the piece of each."""

    def __init__(self, marks: tuple[str, str, str]):
        self.texts = [mark.encode() for mark in marks]
        if not all(self.texts) or len(set(self.texts)) < 3 or any(a[:1] in b[1:] for a in self.texts for b in self.texts):
            raise ValueError("marks must differ, and none may hold the first byte of another behind its own first byte")
        self.buffer = b"".join(self.texts)
        ends = np.cumsum([len(text) for text in self.texts]).tolist()
        self.pieces = [Piece(SENTINELS, end - len(text), end) for text, end in zip(self.texts, ends, strict=True)]

    def arrange(self, size: int, first: int, second: int, form: str) -> list[Piece]:
        """A text of ``size`` bytes cut at two places, its parts in the order of ``form`` behind their marks."""
        prefix, rest = cut([Piece(TEXT, 0, size)], first)
        middle, suffix = cut(rest, second - first)
        parts = {PREFIX: prefix, SUFFIX: suffix, MIDDLE: middle}
        return [piece for part in FORMS[form] for piece in (self.pieces[part], *parts[part])]

    def restore(self, output: bytes, form: str) -> list[Piece]:
        """The pieces of an output that spell its document, in the document's order."""
        if form not in FORMS:
            return [Piece(TEXT, 0, len(output))]
        starts = [output.index(self.texts[part]) for part in FORMS[form]]
        found = dict(zip(FORMS[form], zip(starts, [*starts[1:], len(output)], strict=True), strict=True))
        return [Piece(TEXT, found[part][0] + len(self.texts[part]), found[part][1]) for part in (PREFIX, MIDDLE, SUFFIX)]


def written(pieces: list[Piece], buffers: tuple[bytes, bytes]) -> tuple[bytes, str]:
    """What the pieces spell, and its SHA-256."""
    state, stretches = hashlib.sha256(), [buffers[p.buffer][p.start : p.end] for p in pieces]
    for stretch in stretches:
        state.update(stretch)
    return b"".join(stretches), state.hexdigest()


def draws(seed: str, key: str | None) -> list[int]:
    """Four unsigned 32-bit numbers from the SHA-256 of ``seed:key``; a null key counts as empty."""
    found = hashlib.sha256(f"{seed}:{key or ''}".encode()).digest()
    return [int.from_bytes(found[i : i + 4], "big") for i in range(0, 16, 4)]


def line_borders(data: np.ndarray) -> np.ndarray:
    """Byte places where lines begin or end; a line holds the line feed behind it."""
    borders = np.concatenate([[0], np.flatnonzero(data == _LINE_FEED) + 1, [len(data)]])
    return np.unique(borders)


def _map_rows(source: DataFrame, fields: str, compute: Callable[[str | None, np.ndarray], tuple]) -> DataFrame:
    """``row`` and ``fields``, computed from (key, bytes of the text) one row at a time, in bounded slices."""
    made = StructType.fromDDL(fields)
    schema = StructType([StructField("row", source.schema["row"].dataType), *made])
    kinds = [{"bigint": pa.int64(), "string": pa.string()}[f.dataType.simpleString()] for f in made]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch.column(2)):
                part = batch.slice(start, end - start)
                data, at = text_bytes(part.column(2))
                rows = [compute(key, data[a:b]) for key, a, b in zip(part.column(1).to_pylist(), at[:-1], at[1:], strict=True)]
                columns = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], schema.names)

    return source.mapInArrow(run, schema)


def fill_in_middle(docs: DataFrame, keep: list[str], id_column: str = "doc_id", text_column: str = "text", seed: str = "7",
                   rate: int = 100, suffix_first: int = 50, marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """Every text as a fill-in-the-middle example, beside ``row``, a struct of the ``keep`` columns.

    - ``n_lines``: lines of the text, the last with or without a line feed
    - ``form``: ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or ``plain``
    - ``prefix_chars``, ``middle_chars``: their lengths in characters, null if plain
    - ``output`` and ``output_sha256``: the text for training

    Two borders of lines, drawn from a hash of ``seed`` and the row's id, cut the text. ``rate`` percent of
    the texts are rearranged; of these, ``suffix_first`` percent begin with the suffix. An empty or null text,
    and one that holds a mark, stays plain, so ``restore_texts`` undoes every output exactly. Rows of one id get
    the same draws, and a null id draws as an empty one. Whole texts are used, however long. Other columns
    don't matter, and an empty table gives an empty one.
    """
    table = Marks(marks)

    def example(key: str | None, data: np.ndarray) -> tuple:
        text, borders = data.tobytes(), line_borders(data)
        count = len(borders) - 1
        one, two, share, side = draws(seed, key)
        if not text or share % 100 >= rate or any(mark in text for mark in table.texts):
            return count, "plain", None, None, *written([Piece(TEXT, 0, len(text))], (text, table.buffer))
        form = "spm" if side % 100 < suffix_first else "psm"
        first, second = sorted(int(borders[draw % (count + 1)]) for draw in (one, two))
        chars = [int(np.count_nonzero((data[a:b] & 0xC0) != 0x80)) for a, b in ((0, first), (first, second))]
        return count, form, *chars, *written(table.arrange(len(text), first, second, form), (text, table.buffer))

    source = docs.select(F.struct(*[docs[c].alias(c) for c in keep]).alias("row"), docs[id_column].cast("string").alias("key"), docs[text_column].alias("text"))
    return _map_rows(source, "n_lines long, form string, prefix_chars long, middle_chars long, output string, output_sha256 string", example)


def restore_texts(examples: DataFrame, keep: list[str], marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """The original ``text`` of every example, and ``text_sha256``, from its ``output`` and ``form`` alone."""
    table = Marks(marks)

    def original(form: str | None, data: np.ndarray) -> tuple:
        output = data.tobytes()
        return written(table.restore(output, form), (output, table.buffer))

    source = examples.select(F.struct(*keep).alias("row"), F.col("form").alias("key"), F.col("output").alias("text"))
    return _map_rows(source, "text string, text_sha256 string", original)
