"""Logistic regressions on term counts, fitted side by side without moving rare terms in every step.

Most terms of a large set of posts stand in one text only: links, numbers, misspelt words. The best weight
of such a term follows from how well the other terms explain its text, so it is found beside the text, by
solving one equation. Only terms that several texts share have weights on the Spark driver. The optimum is
that of a plain fit over all terms.
"""

from __future__ import annotations

from collections.abc import Callable, Generator, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plover.session import materialise, scratch_path

# Largest vocabulary CountVectorizer may keep: effectively no cap.
NO_VOCABULARY_CAP = (1 << 31) - 1
#: Stands in every text, so its weight is the intercept. It can't be a term, as terms hold no space.
INTERCEPT = " "
#: Steps that the search for the minimum remembers, and passes over the texts after which it ends in any case.
MEMORY, MAX_PASSES = 10, 500
#: A fit ends once it can gain no more than about this share of its objective.
TOLERANCE = 1e-11
#: Arrays of many texts: where each shared term stands and how often, squared counts of each text's own terms,
#: and how many rows of each class and fold have the text.
_BLOCK = {"text": np.int32, "term": np.int32, "count": np.float64, "own": np.float64, "rows": np.float64}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def _explained(margin: np.ndarray, room: np.ndarray, n0: np.ndarray, n1: np.ndarray) -> np.ndarray:
    """Each text's score once its own terms have their best weights.

    That score u solves u = margin + room * (n1 - (n0 + n1) * sigmoid(u)), where ``room`` is the penalty
    weight times the squared counts of the text's own terms. Newton steps that leave the bracket are halved.
    """
    total = n0 + n1
    low, high = margin - room * n0, margin + room * n1
    u = np.clip(margin, low, high)
    for _ in range(100):
        p = _sigmoid(u)
        off = u - margin - room * (n1 - total * p)
        low, high = np.where(off <= 0, u, low), np.where(off >= 0, u, high)
        step = u - off / (1 + room * total * p * (1 - p))
        step = np.where((step >= low) & (step <= high), step, (low + high) / 2)
        done = np.max(np.abs(step - u) / (1 + np.abs(u)), initial=0) < 1e-14
        u = step
        if done:
            break
    return u


def _texts(rows: DataFrame, folds: int) -> tuple[DataFrame, list[str]]:
    """Each distinct text (columns terms and rows) of rows with terms, label and fold, and the terms that several texts share."""
    counts = [F.count_if((F.col("label") == y) & (F.col("fold") == f)) for y in (0, 1) for f in range(folds)]
    texts = rows.groupBy(F.concat("terms", F.array(F.lit(INTERCEPT))).alias("terms")).agg(F.array(*counts).alias("rows"))
    least = float(min(2, texts.limit(2).count()))
    return texts, CountVectorizer(inputCol="terms", outputCol="counts", vocabSize=NO_VOCABULARY_CAP, minDF=least).fit(texts).vocabulary


def _arrays(batch: pa.RecordBatch, known: pa.Array) -> tuple[list[np.ndarray], tuple[np.ndarray, pa.Array, np.ndarray]]:
    """Texts as arrays over the ``known`` shared terms, and for each of their own terms: the text, the term and its count there."""
    sizes = pc.list_value_length(batch.column(0)).to_numpy()
    text, words = np.repeat(np.arange(len(sizes)), sizes), batch.column(0).flatten()
    codes = pc.index_in(words, value_set=known)
    is_own = pc.is_null(codes).to_numpy(zero_copy_only=False)
    places, counts = np.unique(text[~is_own] * len(known) + codes.drop_null().to_numpy(), return_counts=True)
    rare = words.filter(pa.array(is_own)).dictionary_encode()
    width = max(len(rare.dictionary), 1)
    rare_places, rare_counts = np.unique(text[is_own] * width + rare.indices.to_numpy(), return_counts=True)
    own = np.bincount(rare_places // width, rare_counts.astype(float) ** 2, len(sizes))
    arrays = (places // len(known), places % len(known), counts, own, batch.column(1).flatten().to_numpy())
    typed = [a.astype(t) for a, t in zip(arrays, _BLOCK.values(), strict=True)]
    return typed, (rare_places // width, rare.dictionary.take(pa.array(rare_places % width)), rare_counts)


def _blocks(texts: DataFrame, shared: list[str]) -> DataFrame:
    """The texts (columns terms and rows) as arrays over the shared terms, one row of arrays per batch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(shared, pa.string())
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([a.tobytes()]) for a in _arrays(batch, known)[0]], list(_BLOCK))

    return materialise(texts.select("terms", "rows").mapInArrow(run, ", ".join(f"{name} binary" for name in _BLOCK)),
                       scratch_path(texts.sparkSession, "logistic-texts"))


class _Fits:
    """Fits of one weight column each: the fold that each leaves out, and its penalty weight C."""

    def __init__(self, folds: int, left_out: list[int], penalties: list[float]):
        self.folds, self.left_out, self.penalties = folds, np.array(left_out), np.array(penalties)

    def some(self, places: list[int]) -> _Fits:
        return _Fits(self.folds, self.left_out[places], self.penalties[places])

    def read(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        """Per block: text, term, count and own as stored, then each text's rows of class 0 and 1 in the folds left out, and in the others."""
        for batch in batches:
            for values in zip(*batch.columns, strict=True):
                *arrays, rows = (np.frombuffer(v.as_buffer(), t) for v, t in zip(values, _BLOCK.values(), strict=True))
                rows = rows.reshape(-1, 2, self.folds)
                held = rows[:, :, self.left_out]
                yield *arrays, held, rows.sum(2)[:, :, None] - held

    def scores(self, weights: np.ndarray, text: np.ndarray, term: np.ndarray, count: np.ndarray, own: np.ndarray, learn: np.ndarray) -> np.ndarray:
        # Every text has the intercept, so none is without an entry.
        margin = np.add.reduceat(count[:, None] * weights[term], np.searchsorted(text, np.arange(len(own))))
        return _explained(margin, own[:, None] * self.penalties, learn[:, 0], learn[:, 1])


def _sums(blocks: DataFrame, fits: _Fits, size: int, add: Callable[..., tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """One total per fit, and one per shared term and fit, of what ``add`` finds for each block's texts.

    Totals are added up in Spark, term by term, so the driver gets each once.
    """
    names = [f"fit{i}" for i in range(len(fits.penalties))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((size + 1, len(names)))
        for text, term, count, own, _, learn in fits.read(batches):
            total, each = add(text, term, count, own, learn)
            sums[size] += total
            for i in range(len(names)):
                sums[:size, i] += np.bincount(term, each[text, i] * count, size)
        held = np.flatnonzero(sums.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(held), *(pa.array(sums[held, i]) for i in range(len(names)))], ["place", *names])

    parts = blocks.mapInArrow(run, ", ".join(["place long", *(f"{n} double" for n in names)]))
    found = parts.groupBy("place").agg(*[F.sum(n).alias(n) for n in names]).toArrow()
    sums = np.zeros((size + 1, len(names)))
    sums[found["place"].to_numpy()] = np.stack([found[n].to_numpy() for n in names], axis=1)
    return sums[size], sums[:size]


def _minimise(at: np.ndarray) -> Generator[np.ndarray, tuple[float, np.ndarray], np.ndarray]:
    """L-BFGS for a convex function: yields points, is sent value and gradient there, and returns the best point."""
    value, slope = yield at
    steps: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(MAX_PASSES):
        if slope @ slope <= TOLERANCE * value:
            break
        way, shares = -slope, []
        for moved, turned in reversed(steps):
            shares.append(moved @ way / (moved @ turned))
            way = way - shares[-1] * turned
        if steps:
            way = way * (steps[-1][0] @ steps[-1][1] / (steps[-1][1] @ steps[-1][1]))
        for moved, turned in steps:
            way = way + (shares.pop() - turned @ way / (moved @ turned)) * moved
        length = 1.0
        while True:
            there = at + length * way
            new_value, new_slope = yield there
            # The last term allows for rounding near the minimum.
            if new_value <= value + 1e-4 * length * (slope @ way) + 1e-14 * value:
                break
            length /= 2
            if length < 1e-9:
                return at
        if (there - at) @ (new_slope - slope) > 0:
            steps = [*steps, (there - at, new_slope - slope)][-MEMORY:]
        at, value, slope = there, new_value, new_slope
    return at


def _fit(blocks: DataFrame, fits: _Fits, shared: list[str], share: np.ndarray) -> np.ndarray:
    """Weights of the shared terms, one column per fit that learns from such a share of class 1; every pass over the texts serves all fits that still run."""
    size, penalised = len(shared), np.array([t != INTERCEPT for t in shared], float)

    bend = share * (1 - share)

    def spread(text, term, count, own, learn):
        total = bend * learn.sum(1)
        return np.zeros(len(share)), total / (1 + own[:, None] * fits.penalties * total)

    # Terms are scaled by about the curvature that they give the objective.
    scale = 1 / np.sqrt(penalised[:, None] + fits.penalties * _sums(blocks, fits, size, spread)[1])
    start = np.zeros((size, len(share)))
    start[shared.index(INTERCEPT)] = np.log(share / (1 - share))
    searches = [_minimise(start[:, i] / scale[:, i]) for i in range(len(share))]
    points, best = {i: next(s) for i, s in enumerate(searches)}, start.copy()
    while points:
        running = list(points)
        weights, some = np.stack([points[i] * scale[:, i] for i in running], axis=1), fits.some(running)

        def add(text, term, count, own, learn, weights=weights, some=some):
            u = some.scores(weights, text, term, count, own, learn)
            missed = some.penalties * (learn[:, 1] - learn.sum(1) * _sigmoid(u))
            loss = some.penalties * (learn[:, 1] * np.logaddexp(0, -u) + learn[:, 0] * np.logaddexp(0, u))
            return (loss + own[:, None] * missed**2 / 2).sum(0), -missed

        values, slopes = _sums(blocks, some, size, add)
        values = values + (penalised[:, None] * weights**2).sum(0) / 2
        slopes = slopes + penalised[:, None] * weights
        for place, i in enumerate(running):
            try:
                points[i] = searches[i].send((values[place], slopes[:, place] * scale[:, i]))
            except StopIteration as end:
                best[:, i] = end.value * scale[:, i]
                del points[i]
    return best


def fit_weights(rows: DataFrame, penalty: float, share: float) -> tuple[list[str], np.ndarray, float]:
    """Terms, their weights and the intercept of a logistic regression on all ``rows`` (columns terms and label).

    ``penalty`` is the penalty weight C and ``share`` that of class 1, above 0 and below 1. Terms of single
    texts travel to the Spark driver once, with their final weights.
    """
    texts, shared = _texts(rows.withColumn("fold", F.lit(0)), 2)
    fits = _Fits(2, [1], [penalty])  # The fold left out is empty.
    weights = _fit(_blocks(texts, shared), fits, shared, np.array([share]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(shared, pa.string())
        for batch in batches:
            (text, term, count, own, sizes), (place, words, times) = _arrays(batch, known)
            learn = sizes.reshape(-1, 2, fits.folds).sum(2)[:, :, None]
            u = fits.scores(weights, text, term, count, own, learn)
            missed = penalty * (learn[:, 1] - learn.sum(1) * _sigmoid(u))
            yield pa.RecordBatch.from_arrays([words, pa.array(times * missed[place, 0])], ["term", "weight"])

    own = texts.select("terms", "rows").mapInArrow(run, "term string, weight double").toArrow()
    found = dict(zip(shared, weights[:, 0].tolist(), strict=True))
    intercept = found.pop(INTERCEPT)
    return [*found, *own["term"].to_pylist()], np.concatenate([[*found.values()], own["weight"].to_numpy()]), intercept


def score_left_out(rows: DataFrame, penalties: dict[str, float], folds: int, fitted: dict[int, float]) -> DataFrame:
    """Every row of the ``fitted`` folds, as scored by logistic regressions that learn from all other folds.

    ``rows`` has terms, label (0 or 1) and fold. ``fitted`` gives the share of class 1 in all folds but the
    key's; it must be above 0 and below 1.
    ``penalties`` gives each candidate's penalty weight C. Returns candidate, fold, label and score, the log
    odds of class 1. Rows with the same terms are fitted as one text that counts as often.
    """
    texts, shared = _texts(rows, folds)
    blocks = _blocks(texts, shared)
    models = [(name, fold) for name in penalties for fold in fitted]
    fits = _Fits(folds, [f for _, f in models], [penalties[n] for n, _ in models])
    weights = _fit(blocks, fits, shared, np.array([fitted[f] for _, f in models]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for text, term, count, own, held, learn in fits.read(batches):
            u = fits.scores(weights, text, term, count, own, learn)
            place, label, fit = np.nonzero(held)
            names = pa.array([n for n, _ in models]).take(pa.array(fit))
            yield pa.RecordBatch.from_arrays(
                [names, pa.array(fits.left_out[fit].astype(np.int32)), pa.array(label.astype(np.int32)), pa.array(u[place, fit]),
                 pa.array(held[place, label, fit].astype(np.int32))], ["candidate", "fold", "label", "score", "times"])

    scored = blocks.mapInArrow(run, "candidate string, fold int, label int, score double, times int")
    return scored.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("times")))).drop("_copy", "times")
