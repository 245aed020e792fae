"""Find verbatim benchmark passages in training text with suffix arrays, and drop affected documents.

Each slice of training text becomes a suffix array over its words. Every benchmark suffix is looked
up by binary search, which gives all places where its first words occur. Matches of neighbouring
suffixes join into the longest verbatim passages. Equal windows are looked up once, and each place of a
text is matched with one place of an item, so texts and items that repeat a word thousands of times stay
cheap. Training text is neither shuffled nor copied; only the benchmark travels, in blocks of bounded size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plover.llm.rows import map_texts
from plover.llm.words import ALPHANUMERIC, find_words, hash_words, mix

WINDOW = 13
#: Benchmark text that travels with a job at once; a larger benchmark takes several passes.
BLOCK_BYTES = 8 << 20
_SYMBOL, _PER_KEY, _KEYS = np.uint64(11), 4, 4
_MATCHES = "array<struct<item_id:string,item_word:int,doc_word:int,words:int>>"


def word_keys(hashes: np.ndarray, fill: int = 0) -> np.ndarray:
    """For each word, its first 11 hash bits and those of the next three, in one sortable integer.

    ``fill`` stands for the words behind the last one; 16 further keys hold nothing else.
    """
    symbols = np.concatenate([hashes >> (np.uint64(64) - _SYMBOL), np.full(20, fill, np.uint64)])
    keys = np.zeros(len(hashes) + 16, np.uint64)
    for i in range(_PER_KEY):
        keys = keys << _SYMBOL | symbols[i : i + len(keys)]
    return keys


def suffix_array(keys: np.ndarray, count: int) -> np.ndarray:
    """Word positions ordered by the 16 words that begin there."""
    places = np.arange(count)
    if count <= 1 << 20:
        order = (np.sort(keys[:count] << np.uint64(20) | places.astype(np.uint64)) & np.uint64((1 << 20) - 1)).astype(np.int64)
    else:
        order = np.argsort(keys[:count], kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    tied = np.flatnonzero(np.concatenate([[False], same]) | np.concatenate([same, [False]])) if count else places
    rest = order[tied]
    order[tied] = rest[np.lexsort([keys[rest + _PER_KEY * i] for i in reversed(range(_KEYS))])]
    return order


def search(order: np.ndarray, keys: np.ndarray, wanted: list[np.ndarray], behind: bool) -> np.ndarray:
    """Binary search: the first suffix not below each wanted key (or, with ``behind``, above it)."""
    low, high = np.zeros(len(wanted[0]), np.int64), np.full(len(wanted[0]), len(order))
    for _ in range(len(order).bit_length()):
        middle = np.minimum((low + high) >> 1, len(order) - 1)
        below, equal = np.zeros(len(low), bool), np.ones(len(low), bool)
        for i, part in enumerate(wanted):
            found = keys[order[middle] + _PER_KEY * i]
            below |= equal & (found < part)
            equal &= found == part
        right = (below | equal if behind else below) & (low < high)
        low, high = np.where(right, middle + 1, low), np.where(right | (low >= high), high, middle)
    return low


class Benchmark:
    """The distinct windows of all benchmark items: 13 words each, or a shorter item as a whole.

    ``begins`` and ``width`` describe each distinct window. The items that hold it are listed from
    ``held[window]`` to ``held[window + 1]``: ``item``, ``at`` (where it first stands there) and ``often``
    (whether it stands there again). ``window_at`` has the window that begins at each word, or -1.
    """

    def __init__(self, ids: list[str], texts: list[str], window: int):
        words = find_words(pa.array(texts, pa.string()), ALPHANUMERIC, fold_case=True)
        self.ids, self.first = np.array(ids, dtype=object), words.first
        self.hashes = hash_words(words)
        sizes = np.diff(words.first)
        item = words.text_of_word()
        width = np.minimum(sizes, window)[item]
        begins = np.flatnonzero(np.arange(len(item)) + width <= words.first[item + 1])
        width, item = width[begins], item[begins]
        kind = width.astype(np.uint64)
        for i in range(window):
            inside = np.flatnonzero(i < width)
            kind[inside] = mix(kind[inside] * np.uint64(3) + self.hashes[begins[inside] + i])
        kind = np.unique(kind, return_inverse=True)[1]
        self.window_at, self.owner = np.full(len(self.hashes) + 1, -1), np.append(words.text_of_word(), -1)
        self.window_at[begins] = kind
        order = np.lexsort([begins, item, kind])
        kind, item, begins, width = kind[order], item[order], begins[order], width[order]
        first = np.ones(len(kind), bool)
        first[1:] = (kind[1:] != kind[:-1]) | (item[1:] != item[:-1])
        self.often = np.diff(np.append(np.flatnonzero(first), len(first))) > 1
        kind, self.item, self.at = kind[first], item[first], begins[first]
        head = np.flatnonzero(np.diff(kind, prepend=-1))
        self.held = np.append(head, len(kind))
        self.begins, self.width = self.at[head], width[first][head]
        self.low, self.high = (self._bounds(fill) for fill in (0, (1 << int(_SYMBOL)) - 1))

    def _bounds(self, fill: int) -> list[np.ndarray]:
        spread = np.arange(_PER_KEY * _KEYS)
        inside = spread < self.width[:, None]
        hashes = self.hashes[np.minimum(self.begins[:, None] + spread, max(len(self.hashes) - 1, 0))]
        symbols = np.where(inside, hashes >> (np.uint64(64) - _SYMBOL), np.uint64(fill))
        parts = []
        for i in range(_KEYS):
            part = np.zeros(len(self.begins), np.uint64)
            for j in range(_PER_KEY):
                part = part << _SYMBOL | symbols[:, _PER_KEY * i + j]
            parts.append(part)
        return parts

    def occurrences(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(text's word bounds, word hashes, text, word position, window) of every window found in the texts."""
        words = find_words(texts, ALPHANUMERIC, fold_case=True)
        hashes = hash_words(words)
        none = np.zeros(0, np.int64)
        if not len(hashes) or not len(self.begins):
            return words.first, hashes, none, none, none
        keys = word_keys(hashes)
        order = suffix_array(keys, len(hashes))
        low, high = search(order, keys, self.low, behind=False), search(order, keys, self.high, behind=True)
        counts = high - low
        window = np.repeat(np.arange(len(counts)), counts)
        place = order[np.arange(len(window)) - np.repeat(np.cumsum(counts) - counts - low, counts)]
        text = np.searchsorted(words.first, place, "right") - 1
        fits = place + self.width[window] <= words.first[text + 1]
        window, place, text = window[fits], place[fits], text[fits]
        same = np.ones(len(window), bool)
        for i in range(int(self.width.max())):
            inside = np.flatnonzero(same & (i < self.width[window]))
            same[inside] = hashes[place[inside] + i] == self.hashes[self.begins[window[inside]] + i]
        return words.first, hashes, text[same], place[same], window[same]

    def matches(self, texts: pa.Array) -> list[pa.Array]:
        """Number of words and longest verbatim matches of each text."""
        first, hashes, text, place, window = self.occurrences(texts)
        copies = self.held[window + 1] - self.held[window]
        holder = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies - self.held[window], copies)
        text, place, window = (np.repeat(x, copies) for x in (text, place, window))
        item = self.item[holder]
        order = np.lexsort([place, item, text])
        text, item, place, window, holder = (x[order] for x in (text, item, place, window, holder))
        at, follows = self.at[holder], np.zeros(len(text), bool)
        follows[1:] = (text[1:] == text[:-1]) & (item[1:] == item[:-1]) & (place[1:] == place[:-1] + 1)
        # Where an item repeats a window, the passage that reaches this place goes on if it can.
        for i in np.flatnonzero(self.often[holder] & follows).tolist():
            after = at[i - 1] + 1
            if self.window_at[after] == window[i] and self.owner[after] == item[i]:
                at[i] = after
        begins = ~follows
        begins[1:] |= at[1:] != at[:-1] + 1
        head = np.flatnonzero(begins)
        end = place[np.append(head[1:], len(text))[: len(head)] - 1] + self.width[window[head]]
        text, item, place, at = text[head], item[head], place[head], at[head]
        # A passage may begin before the place where it was taken up.
        longer = np.arange(len(head))
        while len(longer):
            longer = longer[(place[longer] > first[text[longer]]) & (at[longer] > self.first[item[longer]])]
            longer = longer[hashes[place[longer] - 1] == self.hashes[at[longer] - 1]]
            place[longer] -= 1
            at[longer] -= 1
        runs = pa.StructArray.from_arrays(
            [pa.array(self.ids[item], pa.string()), *(pa.array(x.astype(np.int32)) for x in (at - self.first[item], place - first[text], end - place))],
            ["item_id", "item_word", "doc_word", "words"])
        bounds = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
        return [pa.array(np.diff(first)), pa.ListArray.from_arrays(pa.array(bounds), runs)]


def find_passages(docs: DataFrame, items: DataFrame, keep: list[str], text_column: str = "text", item_id: str = "item_id",
                  item_text: str = "text", window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Every longest benchmark passage of ``window`` words or more in each document.

    Words are runs of digits, letters and non-ASCII characters, with A to Z lowered. An item of fewer
    words counts as one passage. Returns ``row`` (a struct of the ``keep`` columns), ``n_words``,
    ``n_hit`` (words inside any passage) and ``matches`` (item_id as text, item_word, doc_word, words).
    One row comes back for each document row, repeated ones included. Null and empty texts have no
    words, null and empty items no passages, and an empty benchmark matches nothing.
    """
    if not 1 <= window <= _PER_KEY * _KEYS:
        raise ValueError(f"window must be 1 to {_PER_KEY * _KEYS} words")
    asked = items.select(items[item_id].cast("string").alias("id"), items[item_text].alias("text")).where("text IS NOT NULL")
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    found = docs.select(F.struct(*[docs[c].alias(c) for c in keep]).alias("row"), docs[text_column].alias("text"))
    earlier = None
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block) if blocks > 1 else asked
        rows = part.orderBy("id", "text").collect()
        ids, texts = [r[0] for r in rows], [r[1] for r in rows]
        last = block == blocks - 1
        carried = ["row"] + ["earlier"] * (earlier is not None) + ["text"] * (not last)
        step = map_texts(found, "text", carried, f"n_words bigint, matches {_MATCHES}",
                         lambda ids=ids, texts=texts: Benchmark(ids, texts, window).matches)
        matches = F.concat("row.earlier", "matches") if earlier is not None else F.col("matches")
        earlier = matches
        found = step.select(F.col("row.row").alias("row"), *([] if last else [F.col("row.text").alias("text")]),
                            "n_words", matches.alias("earlier"))
    # Words covered by the union of all matches: walk them by start, and count what reaches further.
    spans = F.array_sort(F.transform("earlier", lambda m: F.struct(m["doc_word"].alias("a"), (m["doc_word"] + m["words"]).alias("b"))))
    covered = F.aggregate(
        spans, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda s, m: F.struct((s["n"] + F.greatest(F.lit(0), m["b"] - F.greatest(m["a"], s["end"]))).alias("n"),
                              F.greatest(s["end"], m["b"]).alias("end")), lambda s: s["n"].cast("long"))
    return found.select("row", "n_words", covered.alias("n_hit"), F.col("earlier").alias("matches"))


def is_contaminated(share: int = 20):
    """Whether passages cover at least one word in ``share`` of a document."""
    return (F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, items: DataFrame, text_column: str = "text", **options) -> DataFrame:
    """The documents whose benchmark passages cover less than a twentieth of their words, unchanged."""
    return find_passages(docs, items, docs.columns, text_column, **options).where(~is_contaminated()).select("row.*")
