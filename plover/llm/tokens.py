"""Token ids of whole text columns, from a public tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from plover.llm.rows import slices

TOKENIZER_DIR = "TOKENIZER_DIR"
_PLAIN_WORD = "^[A-Za-zÀ-ÖØ-öø-ÿ]+[.,]?$"


def tokenizer_text(name: str, folder: str | None = None) -> str:
    """The JSON text of a tokenizer file, small enough to travel with a job.

    ``folder`` defaults to the environment variable TOKENIZER_DIR.
    """
    with open(os.path.join(folder or os.environ[TOKENIZER_DIR], name), encoding="utf-8") as file:
        return file.read()


def spliced(ids: np.ndarray, first: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs ``ids[first[c]:first[c + 1]]`` of all codes in a row, and where each run begins."""
    lengths = np.diff(first)[codes]
    begins = np.concatenate([[0], np.cumsum(lengths)])
    places = np.repeat(first[codes] - begins[:-1], lengths)
    places += np.arange(begins[-1])
    return ids[places], begins


def _lots(words: pa.Array, size: int = 8192) -> Iterator[list[str]]:
    """The words in lists of that many. They hold no line feed, so a lot leaves Arrow as one string, which is much faster."""
    for start in range(0, len(words), size):
        lot = words.slice(start, size)
        yield pc.binary_join(pa.ListArray.from_arrays([0, len(lot)], lot), pa.scalar("\n", words.type))[0].as_py().split("\n")


class WordTokenizer:
    """Encodes texts with a tokenizer that drops white space and never joins words across it.

    Each distinct word is encoded once and kept in a table for later texts. Beyond ``table_words`` words
    the table starts anew, so it stays small however long a task runs. Words of Latin letters, perhaps with one full
    stop or comma behind, go straight to the tokenizer's merge model; all others take its whole
    chain. Both give the ids that encoding the text in one piece gives.
    """

    def __init__(self, definition: str, special_as_text: bool = False, table_words: int = 1 << 20):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._whole = Tokenizer.from_str(definition)
        self._whole.encode_special_tokens = special_as_text
        self._merges = Tokenizer(self._whole.model)  # both share one vocabulary in memory
        self._marks = {m: self._whole.encode(m, add_special_tokens=False).ids for m in ".,"}
        alphabet = self._byte_letters()
        self._table_words = table_words
        self._forget()
        self._letters = {c: "".join(alphabet[b] for b in chr(c).encode()) for c in range(0xC0, 0x100)}

    @staticmethod
    def _byte_letters() -> dict[int, str]:
        """The printable stand-in of each byte in byte-level vocabularies."""
        shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        hidden = [b for b in range(256) if b not in shown]
        return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}

    def _word_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of every distinct word, one after the other, and where each word's ids begin."""
        plain = pc.match_substring_regex(words, _PLAIN_WORD)
        stems = pc.utf8_rtrim(pc.utf8_lower(words.filter(plain)), ".,")
        distinct = stems.dictionary_encode()
        counts = np.zeros(len(words) + 1, np.int64)
        ids, first = np.zeros(0, np.uint32), np.zeros(1, np.int64)
        if len(distinct.dictionary):
            # The library keeps over a hundred bytes for each token of a call, so words go in small lots.
            runs, sizes = [], []
            for lot in _lots(distinct.dictionary):
                letters = [w if w.isascii() else w.translate(self._letters) for w in lot]
                encoded = self._merges.encode(letters, is_pretokenized=True, add_special_tokens=False)
                runs.append(np.array(encoded.ids, np.uint32))
                sizes.append(np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(letters)))
            ids, first = np.concatenate(runs), np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
        others = [e.ids for lot in _lots(words.filter(pc.invert(plain))) for e in self._whole.encode_batch_fast(lot, add_special_tokens=False)]
        # A table of runs: the stems, the two marks, then the other words.
        tail = [self._marks["."], self._marks[","], *others]
        tail_first = np.cumsum([0, *map(len, tail)]) + len(ids)
        ids = np.concatenate([ids, np.array([i for run in tail for i in run], np.uint32)])
        first = np.concatenate([first, tail_first[1:]])
        stem_count = len(distinct.dictionary)
        is_plain = plain.to_numpy(zero_copy_only=False)
        dots = pc.ends_with(words, ".").to_numpy(zero_copy_only=False) & is_plain
        commas = pc.ends_with(words, ",").to_numpy(zero_copy_only=False) & is_plain
        runs = np.ones(len(words), np.int64) + dots + commas
        at = np.concatenate([[0], np.cumsum(runs)])
        table = np.zeros(at[-1], np.int64)
        table[at[:-1][is_plain]] = distinct.indices.to_numpy()
        table[at[:-1][~is_plain]] = stem_count + 2 + np.arange(len(others))
        table[at[:-1][dots] + 1] = stem_count
        table[at[:-1][commas] + 1] = stem_count + 1
        ids, begins = spliced(ids, first, table)
        counts = begins[at]
        return ids, counts

    def _forget(self) -> None:
        self._words, self._ids, self._first = pa.array([], pa.large_string()), np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _places(self, words: pa.Array) -> np.ndarray:
        """Where the distinct ``words`` stand in the table, after adding those it lacks."""
        if len(self._words) > self._table_words:
            self._forget()
        places = pc.index_in(words, value_set=self._words)
        lacking = pc.is_null(places)
        new = words.filter(lacking)
        places = places.fill_null(0).to_numpy().astype(np.int64)
        if len(new):
            ids, first = self._word_ids(new)
            places[lacking.to_numpy(zero_copy_only=False)] = len(self._words) + np.arange(len(new))
            self._words = pa.concat_arrays([self._words, new])
            self._first = np.concatenate([self._first, first[1:] + len(self._ids)])
            self._ids = np.concatenate([self._ids, ids])
        return places

    def encode(self, texts: pa.Array, slice_bytes: int = 4 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Yield (first row, end row, ids, offsets): the ids of those rows and where each row begins.

        Null texts have no ids. Rows are taken in slices of about ``slice_bytes``, so memory stays bounded.
        """
        for row, end in slices(texts, slice_bytes):
            split = pc.ascii_split_whitespace(texts.slice(row, end - row).cast(pa.large_string()).fill_null(""))
            words = split.flatten().dictionary_encode()
            codes = self._places(words.dictionary)[words.indices.to_numpy()]
            ids, begins = spliced(self._ids, self._first, codes)
            lengths = pc.list_value_length(split).to_numpy(zero_copy_only=False)
            yield row, end, ids, begins[np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)]
