"""Score texts for toxicity after undoing disguises such as ``1d10t``, ``s t u p i d`` or ``looooser``.

A disguised word is read as a noisy channel's output. Each character stands in a lattice of what may
have been meant: itself, letters that it resembles, or nothing (a separator, or one letter drawn
out). A Viterbi search picks the reading that a character model, counted over the whole corpus,
finds most likely. Plain words have a single path and are left alone. A doubled letter may be right, so
such a word counts both as written and as read.

The restored words, and their beginnings (for inflected forms), carry weights learnt from labels:
how much more often they occur in toxic texts. A text's score comes from its two heaviest words.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plover.llm.rows import map_texts, slices
from plover.llm.words import SPACED, Words, find_words, hash_words, text_bytes
from plover.session import materialise, scratch_path

#: Letters that each sign is written for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il",
              "+": "t", "*": "aeiou", "(": "c"}
SEPARATORS = " .-_*'"
#: Labelled texts that weights are learnt from, at most; they are picked by a hash of their text.
TRAINING_TEXTS = 40_000
PREFIXES = (4, 5, 6, 7)
_SYMBOLS = 28  # other signs, a to z, letters beyond ASCII
_LETTER = np.zeros(256, np.int64)
_LETTER[0x61:0x7B] = np.arange(1, 27)
_LETTER[0x41:0x5B] = np.arange(1, 27)
_LETTER[0x80:] = 27
_SIGN = np.zeros(256, bool)
_SIGN[[ord(c) for c in {*LOOKALIKES, *SEPARATORS} - {" "}]] = True
_EDGE = np.zeros(256, bool)
_EDGE[[ord(c) for c in ".,;:?!\"'()[]"]] = True
_REMEMBERED = 64
_PARTS = re.compile(rf"[\s{re.escape(SEPARATORS)}]+")


class Model(NamedTuple):
    """What scoring needs: letter-pair to letter log odds, feature weights, and a logistic fit."""

    letters: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    fit: np.ndarray


def restore(word: str, letters: np.ndarray) -> str:
    """The likeliest plain reading of a disguised word."""
    code = lambda c: ord(c) - 96 if "a" <= c <= "z" else 27 if ord(c) > 127 else 0
    states = {(0, 0): (0.0, None)}  # a reading is a chain of (readings before, letter), so long ones cost no copies
    for i, sign in enumerate(word):
        readings = [*LOOKALIKES.get(sign, ""), *([sign] if sign.isalpha() else [])]
        drop = -0.1 if sign in SEPARATORS else -1.0 if i and sign == word[i - 1] else -8.0 if not sign.isalpha() else None
        after: dict[tuple[int, int], tuple[float, tuple | None]] = {}
        for (a, b), (score, text) in states.items():
            steps = [((b, code(c)), score + letters[a, b, code(c)], (text, c)) for c in readings]
            if drop is not None:
                steps.append(((a, b), score + drop - 3.0 * (not sign in SEPARATORS and bool(readings) and sign != word[i - 1]), text))
            for state, total, reading in steps:
                if state not in after or total > after[state][0]:
                    after[state] = (total, reading)
        states = after
    _, text = max(((score + letters[a, b, 0], text) for (a, b), (score, text) in states.items()), key=lambda found: found[0])
    found = []
    while text:
        text, letter = text
        found.append(letter)
    return "".join(reversed(found))


def decoder(letters: np.ndarray) -> Callable[[str], str]:
    """All readings of a disguised word or run of letters, parted by spaces; those of short ones are remembered.

    Separators may stand inside a word or between two. So their longer parts are read on their own
    too, and letters written apart are also read from each letter on: ``y o u i d i o t`` holds ``idiot``.
    """
    def read(word: str) -> str:
        whole, parts = restore(word, letters), _PARTS.split(word)
        if len(parts) == 1:
            return whole
        if max(map(len, parts)) == 1:
            return " ".join([whole, *(whole[i : i + PREFIXES[-1]] for i in range(1, len(whole) - PREFIXES[0] + 1))])
        return " ".join([whole, *(restore(part, letters) for part in parts if len(part) >= PREFIXES[0])])

    short = lru_cache(1 << 16)(read)
    return lambda word: short(word) if len(word) <= _REMEMBERED else read(word)


def count_letters(docs: DataFrame, text_column: str = "text") -> np.ndarray:
    """log P(letter | two letters before) over the whole corpus; one row per task and triple is summed."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_SYMBOLS**3, np.int64)
        for batch in batches:
            for a, b in slices(batch.column(0)):
                texts = batch.column(0).slice(a, b - a)
                codes = _LETTER[text_bytes(texts)[0]]
                joined = _joined(texts, len(codes))
                triples = (codes[:-2] * _SYMBOLS + codes[1:-1]) * _SYMBOLS + codes[2:]
                total += np.bincount(triples[joined[1:] & joined[:-1]], minlength=len(total))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["triple", "n"])

    rows = docs.select(docs[text_column].alias("text")).mapInArrow(count, "triple long, n long").groupBy("triple").agg(F.sum("n")).collect()
    counts = np.full(_SYMBOLS**3, 0.05)
    for triple, n in rows:  # at most 28 ** 3 rows
        counts[triple] += n
    counts = counts.reshape(_SYMBOLS, _SYMBOLS, _SYMBOLS)
    return np.log(counts / counts.sum(2, keepdims=True))


def _joined(texts: pa.Array, size: int) -> np.ndarray:
    """Whether each byte but the first belongs to the same text as the byte before it."""
    joined = np.ones(size + 1, bool)
    joined[text_bytes(texts)[1]] = False
    return joined[1:-1] if size else joined[:0]


def restored_words(texts: pa.Array, decode: Callable[[str], str]) -> tuple[Words, np.ndarray, Words, np.ndarray]:
    """Plain words with their texts, and restored ones with theirs."""
    words = find_words(texts, SPACED, fold_case=True)
    starts, ends, data = words.starts.copy(), words.ends.copy(), words.data
    owner = words.text_of_word()
    # Neighbours of a byte count only if they belong to the same text, so texts are read alike whatever lies beside them.
    joined = _joined(texts, len(data))
    letter, same = _LETTER[data] > 0, np.zeros(len(data), bool)
    same[1:] = joined & (data[1:] == data[:-1])
    odd = np.zeros(len(data), bool)
    odd[1:] |= joined & letter[:-1]
    odd[:-1] |= joined & letter[1:]
    odd &= _SIGN[data]
    odd[1:] |= letter[1:] & same[1:] & same[:-1]
    disguise, doubled = np.zeros((2, len(data) + 1), np.int64)
    np.cumsum(odd, out=disguise[1:])
    np.cumsum(letter & (data < 0x80) & same, out=doubled[1:])
    # Punctuation around a word is no part of it, but a word keeps one byte.
    place = np.arange(len(data))
    last = np.maximum.accumulate(np.where(_EDGE[data], -1, place))
    first = np.minimum.accumulate(np.where(_EDGE[data], len(data), place)[::-1])[::-1]
    plain_ends = np.maximum(last[ends - 1] + 1, starts + 1)
    starts = np.minimum(first[starts], plain_ends - 1)
    flagged = disguise[plain_ends] > disguise[starts]
    twice = ~flagged & (doubled[plain_ends] > doubled[np.minimum(starts + 1, plain_ends)])
    single = (plain_ends - starts == 1) & (_LETTER[data[starts]] + _SIGN[data[starts]] > 0)
    same = np.concatenate([[False], single[1:] & single[:-1] & (owner[1:] == owner[:-1])]) if len(single) else single
    heads = np.flatnonzero(single & ~same)
    tails = np.flatnonzero(single & ~np.append(same[1:], False))
    apart = tails - heads >= 2  # letters written apart
    heads, tails = heads[apart], tails[apart]
    odd_words = np.flatnonzero(flagged | twice)
    _, some, which = np.unique(hash_words(words._replace(starts=starts[odd_words], ends=plain_ends[odd_words])), return_index=True, return_inverse=True)
    firsts, lasts = np.concatenate([odd_words[some], heads]), np.concatenate([odd_words[some], tails])
    again = find_words(pa.array([decode(data[a:b].tobytes().decode("utf-8", "replace")) for a, b in zip(starts[firsts].tolist(), plain_ends[lasts].tolist(), strict=True)],
                                pa.string()), SPACED)
    which = np.concatenate([which, len(some) + np.arange(len(heads))])
    counts = np.diff(again.first)[which]
    place = np.arange(counts.sum()) + np.repeat(again.first[which] - np.cumsum(counts) + counts, counts)
    keep = ~flagged
    return (words._replace(starts=starts[keep], ends=plain_ends[keep]), owner[keep],
            again._replace(starts=again.starts[place], ends=again.ends[place]), np.repeat(np.concatenate([owner[odd_words], owner[heads]]), counts))


def word_features(texts: pa.Array, decode: Callable[[str], str]) -> tuple[np.ndarray, np.ndarray]:
    """(text, features) of every restored word: hashes of the word and of its beginnings."""
    parts = []
    words, owner, again, owner_again = restored_words(texts, decode)
    for group, texts_of in ((words, owner), (again, owner_again)):
        columns = [hash_words(group)]
        for size in PREFIXES:
            cut = group._replace(ends=np.minimum(group.starts + size, group.ends))
            columns.append(hash_words(cut) + np.uint64(size))
        parts.append((texts_of, np.stack(columns, 1)))
    return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])


def heaviest(texts: pa.Array, decode: Callable[[str], str], features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Weights of each text's two heaviest words (0 where there are none)."""
    owner, found = word_features(texts, decode)
    top = np.zeros((len(texts), 2))
    if len(features) and len(found):
        place = np.minimum(np.searchsorted(features, found), len(features) - 1)
        value = np.where(features[place] == found, weights[place], 0).max(1)
        some = np.flatnonzero(value > 0)
        some = some[np.lexsort([-value[some], owner[some]])]
        head = np.flatnonzero(np.diff(owner[some], prepend=-1))
        top[owner[some[head]], 0] = value[some[head]]
        second = head[np.diff(head, append=len(some)) > 1] + 1
        top[owner[some[second]], 1] = value[some[second]]
    return top


def fit_toxicity(docs: DataFrame, labels: DataFrame, learn: Column | None = None, id_column: str = "doc_id", text_column: str = "text",
                 label_column: str = "toxic", training_texts: int = TRAINING_TEXTS) -> Model:
    """Learn a model from the labelled documents for which ``learn`` (a condition on ``id``) holds.

    Letters are counted over all documents. Weights come from three quarters of at most about
    ``training_texts`` labelled texts, and the logistic fit from the last quarter. Rows without text or
    label are skipped. Without labels of both kinds, every score is below 0.5.
    """
    letters = count_letters(docs, text_column)
    marks = labels.select(labels[id_column].alias("id"), labels[label_column].alias("toxic")).where("id IS NOT NULL AND toxic IS NOT NULL")
    marks = marks.where(learn) if learn is not None else marks
    share = min(1.0, training_texts / max(1, marks.count()))
    marks = marks.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    texts = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text")).where("text IS NOT NULL")
    known = materialise(texts.join(F.broadcast(marks), "id").withColumn("part", F.pmod(F.xxhash64("text"), F.lit(4)).cast("int")), scratch_path(texts.sparkSession, "labelled-texts"))

    def tally() -> Callable:
        decode = decoder(letters)

        def count(texts: pa.Array) -> list[pa.Array]:
            owner, found = word_features(texts, decode)
            rows = [np.unique(found[a:b]) for a, b in zip(*(lambda x: (x[:-1], x[1:]))(np.searchsorted(np.sort(owner), np.arange(len(texts) + 1))), strict=True)] \
                if len(owner) and (np.diff(owner) >= 0).all() else [np.unique(found[owner == i]) for i in range(len(texts))]
            flat = np.concatenate([*rows, np.zeros(0, np.uint64)]).view(np.int64)
            return [pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, rows)]).astype(np.int32)), pa.array(flat))]

        return count

    learnt = known.where("part != 3")
    sizes = {bool(r[0]): r[1] for r in learnt.groupBy(F.col("toxic") > 0).count().collect()}
    bad, good = sizes.get(True, 0), sizes.get(False, 0)
    empty = Model(letters, np.zeros(0, np.uint64), np.zeros(0), np.array([-5.0, 0.0, 0.0]))
    if not bad or not good:
        return empty
    odds = F.log((F.col("bad") + 0.5) / (bad + 1)) - F.log((F.col("good") + 0.5) / (good + 1))
    rows = map_texts(learnt, "text", ["toxic"], "features array<bigint>", tally).select(
        (F.col("row.toxic") > 0).alias("toxic"), F.explode("features").alias("feature")).groupBy("feature").agg(
        F.count_if("toxic").alias("bad"), F.count_if(~F.col("toxic")).alias("good")).where("bad >= 4").select(
        "feature", odds.alias("weight")).where("weight > 1.5").toPandas()  # bounded by the training texts
    features, weights = rows["feature"].to_numpy(np.int64).view(np.uint64), rows["weight"].to_numpy(float)
    order = np.argsort(features)
    model = empty._replace(features=features[order], weights=weights[order])
    checked = map_texts(known.where("part = 3"), "text", ["toxic"], "first double, second double", lambda: _weigher(model)).select(
        (F.col("row.toxic") > 0).cast("double"), "first", "second").toPandas().to_numpy(float)
    x, y, fit = np.column_stack([np.ones(len(checked)), checked[:, 1:]]), checked[:, 0], np.zeros(3)
    for _ in range(30):  # Newton steps with a little ridge
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        fit -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(3) * 0.1, x.T @ (p - y) + 0.1 * fit)
    return model._replace(fit=fit)


def _weigher(model: Model) -> Callable[[pa.Array], list[pa.Array]]:
    decode = decoder(model.letters)
    return lambda texts: [pa.array(c) for c in heaviest(texts, decode, model.features, model.weights).T.copy()]


def score_toxicity(docs: DataFrame, model: Model, keep: list[str], text_column: str = "text") -> DataFrame:
    """``row`` (a struct of the ``keep`` columns) and ``score``, from 0 to 1, for every document row.

    Null and empty texts score like harmless ones. The result depends on the text alone.
    """
    def prepare() -> Callable[[pa.Array], list[pa.Array]]:
        weigh, fit = _weigher(model), model.fit

        def score(texts: pa.Array) -> list[pa.Array]:
            first, second = (c.to_numpy() for c in weigh(texts))
            return [pa.array(1 / (1 + np.exp(-np.clip(fit[0] + fit[1] * first + fit[2] * second, -30, 30))))]

        return score

    return map_texts(docs, text_column, keep, "score double", prepare)


def drop_toxic(docs: DataFrame, model: Model, text_column: str = "text") -> DataFrame:
    """The documents that score below 0.5, unchanged."""
    return score_toxicity(docs, model, docs.columns, text_column).where("score < 0.5").select("row.*")
