"""Words of whole Arrow text columns as NumPy arrays: where they lie, and a 64-bit hash of each.

Works on the UTF-8 bytes of a column at once, with no Python loop over words or documents. Both
kinds of word used here are defined by ASCII bytes only, so bytes of longer characters always
belong to a word.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
_LENGTH = np.uint64(0x9E3779B97F4A7C15)
_STEPS = (np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA0761D6478BD642F), np.uint64(0xE7037ED1A0B428DB),
          np.uint64(0x8EBC6AF09C88C6E3), np.uint64(0x589965CC75374CC3))
_LOW_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)
_LONG_WORD = 64


def _byte_set(allowed) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(allowed)] = True
    return table


#: Runs of anything but space, tab, line breaks, vertical tab and form feed.
SPACED = _byte_set(set(range(256)) - {0x20, *range(0x09, 0x0E)})
#: Runs of digits, lower-case ASCII letters and non-ASCII characters.
ALPHANUMERIC = _byte_set({*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)})

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[0x41:0x5B] += 32


class Words(NamedTuple):
    """Words of a column: byte ranges in ``data``, and where each text's words begin.

    Text ``t`` has the words ``first[t]`` to ``first[t + 1] - 1``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the byte offset of each text; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def find_words(texts: pa.Array, word_bytes: np.ndarray, fold_case: bool = False) -> Words:
    """Locate the words of every text; ``fold_case`` lowers A to Z first."""
    data, offsets = text_bytes(texts)
    if fold_case:
        data = _FOLD[data]
    inside = word_bytes[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before = np.zeros(len(data), dtype=bool)
    before[1:] = inside[:-1]
    before &= ~edge[:-1]
    starts = np.flatnonzero(inside & ~before)
    after = np.zeros(len(data), dtype=bool)
    after[:-1] = inside[1:]
    after &= ~edge[1:]
    ends = np.flatnonzero(inside & ~after) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    values = values ^ (values >> np.uint64(30))
    values *= _MIX_1
    values ^= values >> np.uint64(27)
    values *= _MIX_2
    values ^= values >> np.uint64(31)
    return values


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of each word, eight bytes at a time; very long words by BLAKE2."""
    padded = np.concatenate([words.data, np.zeros(8, np.uint8)])
    eights = np.ndarray((len(words.data) + 1,), dtype="<u8", buffer=padded, strides=(1,))
    left = words.ends - words.starts
    hashes = mix((eights[words.starts] & _LOW_BYTES[np.minimum(left, 8)]) + left.astype(np.uint64) * _LENGTH)
    rest = np.flatnonzero((left > 8) & (left <= _LONG_WORD))
    done = 8
    while len(rest):
        piece = eights[words.starts[rest] + done] & _LOW_BYTES[np.minimum(left[rest] - done, 8)]
        hashes[rest] = mix(hashes[rest] * _STEPS[0] + piece)
        done += 8
        rest = rest[left[rest] > done]
    for i in np.flatnonzero(left > _LONG_WORD):
        digest = hashlib.blake2b(words.data[words.starts[i] : words.ends[i]].tobytes(), digest_size=8).digest()
        hashes[i] = int.from_bytes(digest, "little")
    return hashes


def hash_runs(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive word hashes, in order (runs may span texts)."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total, done, power, level = np.zeros(count, np.uint64), 0, hashes, 0
    while width >> level:
        if width >> level & 1:
            total = total * _STEPS[1] + power[done : done + count]
            done += 1 << level
        level += 1
        if width >> level:
            power = power[: -(1 << level - 1)] * _STEPS[2] + power[1 << level - 1 :]
            power ^= power >> np.uint64(29)
    return mix(total)


def run_starts(words: Words, width: int) -> np.ndarray:
    """Whether a run of ``width`` words that begins at each word ends within the same text."""
    last = np.repeat(words.first[1:], np.diff(words.first)) - width
    return np.arange(len(words.starts)) <= last
