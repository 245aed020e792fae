"""Remove passages that an earlier document already holds, located with Aho-Corasick automata.

First, recurring passages are confirmed. Every window of consecutive words is hashed, and slices of
documents send their distinct hashes, dealt by value, to tasks that find each window's first
document. What comes back is one bit for each window: whether an earlier document has it.

Then the recurring phrases of a shard of documents are compiled into an automaton, and the shard's
texts are streamed through it, which finds every occurrence and the words it covers. A phrase is
one window long; a longer passage is tiled with such phrases.
"""

from __future__ import annotations

import itertools
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plover.llm.rows import slices
from plover.llm.words import SPACED, find_words, hash_runs, hash_words, mix, run_starts
from plover.session import materialise, scratch_path

WINDOW = 13
#: Bytes of text whose window hashes make one task's share of the comparison.
SHARE_BYTES = 24 << 20
_SENT = "slice string, share int, docs binary, counts binary, hashes binary, links binary, text_keys binary"
_MOST_SHARES = 0xFFFF - 1


def _share_type(shares: int) -> np.dtype:
    """The smallest integer that numbers all shares; its highest value marks a repeated window."""
    return np.dtype("<u1" if shares < 0xFF else "<u2")


def window_rows(ids: np.ndarray, keys: np.ndarray, texts: pa.Array, window: int, shares: int, name: str) -> Iterator[tuple]:
    """A slice's rows for the comparison: its distinct window hashes by share, and how to read the answers.

    The last row, of a negative share, holds the share of each window in order. A window that the
    slice has before, in the same or an earlier document, isn't sent again but linked to that one.
    """
    order = np.argsort(ids, kind="stable")
    ids, keys, texts = ids[order], keys[order], texts.take(pa.array(order))
    words = find_words(texts, SPACED)
    inside = run_starts(words, window)
    hashes = hash_runs(hash_words(words), window)
    hashes = hashes[inside[: len(hashes)]]
    owner = words.text_of_word()[inside]
    counts = np.bincount(owner, minlength=len(ids)).astype("<i4")
    by_value = np.argsort(hashes, kind="stable")
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[by_value[1:]] != hashes[by_value[:-1]]
    first = by_value[np.flatnonzero(new)][np.cumsum(new) - 1] if len(hashes) else by_value
    link = np.empty(len(hashes), np.int64)
    link[by_value] = first
    again = link != np.arange(len(hashes))
    share = (mix(hashes) % np.uint64(shares)).astype(_share_type(shares))
    sent = np.flatnonzero(~again)
    sent = sent[np.argsort(share[sent], kind="stable")]
    bounds = np.searchsorted(share[sent], np.arange(shares + 1))
    for number, (a, b) in enumerate(itertools.pairwise(bounds.tolist())):
        if a < b:
            docs, per_doc = np.unique(owner[sent[a:b]], return_counts=True)
            yield name, number, ids[docs].tobytes(), per_doc.astype("<i4").tobytes(), hashes[sent[a:b]].tobytes(), b"", b""
    share[again] = np.iinfo(share.dtype).max
    yield name, -1 - zlib.crc32(name.encode()) % (1 << 16), ids.tobytes(), counts.tobytes(), share.tobytes(), link[again].astype("<i4").tobytes(), keys.tobytes()


def mark_share(rows: pd.DataFrame) -> pd.DataFrame:
    """Replace a share's hashes by packed bits: whether a smaller document id has the same window."""
    if rows["share"].iloc[0] < 0:
        return rows
    parts = [np.frombuffer(h, "<u8") for h in rows["hashes"]]
    docs = np.concatenate([np.repeat(np.frombuffer(d, "<i8"), np.frombuffer(c, "<i4")) for d, c in zip(rows["docs"], rows["counts"], strict=True)])
    hashes = np.concatenate(parts)
    order = np.argsort(hashes)
    heads = np.flatnonzero(np.concatenate([[True], hashes[order[1:]] != hashes[order[:-1]]]))
    earliest = np.repeat(np.minimum.reduceat(docs[order], heads), np.diff(heads, append=len(order)))
    seen = np.empty(len(order), bool)
    seen[order] = earliest < docs[order]
    bits = [np.packbits(x).tobytes() for x in np.split(seen, np.cumsum([len(p) for p in parts])[:-1])]
    return rows.assign(hashes=bits, docs=b"", counts=b"")


def gather_marks(rows: pd.DataFrame) -> pd.DataFrame:
    """The bits of each document of one slice that repeats anything."""
    layout = rows[rows["share"] < 0].iloc[0]
    ids, keys = np.frombuffer(layout["docs"], "<i8"), np.frombuffer(layout["text_keys"], "<i8")
    counts = np.frombuffer(layout["counts"], "<i4")
    share = np.frombuffer(layout["hashes"], "<u1" if len(layout["hashes"]) == counts.sum() else "<u2")
    seen = np.zeros(len(share), bool)
    order = np.argsort(share, kind="stable")
    bounds = np.searchsorted(share[order], np.arange(int(rows["share"].max()) + 2))
    for number, bits in zip(rows["share"], rows["hashes"], strict=True):
        if number >= 0:
            places = order[bounds[number] : bounds[number + 1]]
            seen[places] = np.unpackbits(np.frombuffer(bits, np.uint8), count=len(places)).astype(bool)
    again, link = np.flatnonzero(share == np.iinfo(share.dtype).max), np.frombuffer(layout["links"], "<i4")
    doc = np.repeat(ids, counts)
    seen[again] = seen[link] | (doc[again] > doc[link])
    pieces = np.split(seen, np.cumsum(counts)[:-1])
    found = [(i, k, np.packbits(p).tobytes()) for i, k, p in zip(ids.tolist(), keys.tolist(), pieces, strict=True) if p.any()]
    return pd.DataFrame(found, columns=["id", "text_key", "seen"])


def phrase_starts(seen: np.ndarray, window: int) -> np.ndarray:
    """Windows that cover the same words as all marked windows, about one in ``window`` of them."""
    marked = np.flatnonzero(seen)
    run = np.flatnonzero(np.diff(marked, prepend=-2) > 1)
    ends = np.append(run[1:], len(marked)) - 1
    step = np.arange(len(marked)) - np.repeat(run, np.diff(run, append=len(marked)))
    chosen = step % window == 0
    chosen[ends] = True
    return marked[chosen]


def cut_repeats(texts: list[bytes], marks: list[bytes | None], window: int) -> Iterator[tuple[str, int, int]]:
    """Kept text, number of words and number removed of each text of a shard."""
    import ahocorasick

    automaton = ahocorasick.Automaton()
    split = [text.split() for text in texts]
    seen = [None if bits is None else np.unpackbits(np.frombuffer(bits, np.uint8)).astype(bool) for bits in marks]
    for words, flags in zip(split, seen, strict=True):
        if flags is not None:
            for start in phrase_starts(flags, window).tolist():
                # One character per byte; spaces on both sides keep matches on whole words.
                phrase = b" ".join([b"", *words[start : start + window], b""]).decode("latin-1")
                automaton.add_word(phrase, len(phrase))
    if len(automaton):
        automaton.make_automaton()
    for words, flags in zip(split, seen, strict=True):
        gone = np.zeros(len(words) + 1, np.int64)
        if len(automaton):
            line = b" ".join([b"", *words, b""])
            found = [end - size + 1 for end, size in automaton.iter(line.decode("latin-1"))]
            if found and flags is not None:
                spaces = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
                starts = np.searchsorted(spaces, found)
                starts = starts[flags[starts]]  # an earlier document has it; else this is the first
                np.add.at(gone, starts, 1)
                np.add.at(gone, starts + window, -1)
        keep = np.cumsum(gone)[:-1] == 0
        kept = words if keep.all() else itertools.compress(words, keep.tolist())
        yield b" ".join(kept).decode(), len(words), len(words) - int(keep.sum())


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, id_column: str = "doc_id", text_column: str = "text",
                             share_bytes: int = SHARE_BYTES) -> DataFrame:
    """Each document without the words of any ``window``-word run that starts in a smaller id's text too.

    Returns ``id``, ``text`` (the words kept, joined by one space), ``n_words`` and ``n_removed`` for
    every row. Runs are judged on the input texts, not on what is left of them. Words are runs without
    white space, compared exactly. Null and short texts lose nothing. Rows that share an id count as
    one document and don't shorten each other; rows with a null id neither lose words nor cost others any.
    """
    spark = docs.sparkSession
    keyed = docs.select(docs[id_column].cast("long").alias("id"), F.coalesce(docs[text_column], F.lit("")).alias("text")).withColumn(
        "text_key", F.xxhash64("text"))
    size = keyed.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shares = min(max(1, -(-size // share_bytes)), _MOST_SHARES)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task that runs again names its slices alike, so those that were compared before still fit.
        part, numbers = TaskContext.get().partitionId(), itertools.count()
        for batch in batches:
            for a, b in slices(batch.column(1)):
                ids, texts, keys = (c.slice(a, b - a) for c in batch.columns)
                name = f"{part}-{next(numbers)}"
                for row in window_rows(ids.to_numpy(), keys.to_numpy(), texts, window, shares, name):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([v]) for v in row[:1]] + [pa.array([row[1]], pa.int32())] + [pa.array([v], pa.binary()) for v in row[2:]],
                        ["slice", "share", "docs", "counts", "hashes", "links", "text_keys"])

    sent = keyed.where("id IS NOT NULL").mapInArrow(send, _SENT)
    answers = materialise(sent.groupBy("share").applyInPandas(mark_share, _SENT), scratch_path(spark, "repeat-marks"))
    marks = answers.groupBy("slice").applyInPandas(gather_marks, "id long, text_key long, seen binary").dropDuplicates(["id", "text_key"])

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(1)):
                ids, texts, seen = (c.slice(a, b - a) for c in batch.columns)
                rows = list(zip(*cut_repeats(texts.cast(pa.binary()).to_pylist(), seen.to_pylist(), window), strict=True))
                yield pa.RecordBatch.from_arrays([ids, *(pa.array(r) for r in rows)], ["id", "text", "n_words", "n_removed"])

    return keyed.join(marks, ["id", "text_key"], "left").select("id", "text", "seen").mapInArrow(
        stream, "id long, text string, n_words long, n_removed long")
