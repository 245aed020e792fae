"""Hard negatives for contrastive training, from threshold joins over an inverted index.

For an anchor and one of its positives, hard negatives are rows of other labels that score within a
window below the positive. Rows are dealt into blocks of bounded size. Each block has an inverted index
over its dimensions, which leaves out those that a bound on norms covers. A join adds up partial scores
dimension by dimension, drops rows that the rest can't lift over the threshold, and completes the others.
Thresholds start high and are lowered until the windows are full, so results are exact.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plover.session import materialise, scratch_path

BLOCK_ROWS, BLOCK_ANCHORS = 16384, 4096
#: Anchors joined at once, dimensions added at once, and the rounds in which a threshold falls to its end.
GROUP, STEP, ROUNDS = 64, 16, 4
#: Rows are only taken out of the partial sums once so few are left, since moving them costs time.
DENSE = 0.7


def _reach(vectors: np.ndarray, step: int) -> np.ndarray:
    """Norms of the first 0, ``step``, 2 ``step``, ... dimensions of each vector, rounded up."""
    squares = np.add.reduceat(vectors**2, np.arange(0, vectors.shape[1], step), axis=1)
    return np.sqrt(np.concatenate([np.zeros((len(vectors), 1)), np.cumsum(squares, 1)], 1)) * (1 + 1e-9)


class NormIndex:
    """Posting lists of whole-numbered vectors, a few dimensions at a time.

    Dimensions with little weight come first. They are the ones that norms cover, so a row rarely needs them.
    """

    def __init__(self, vectors: np.ndarray, step: int = STEP):
        self.step, self.order = step, np.argsort((vectors**2).sum(0), kind="stable")
        self.vectors = np.ascontiguousarray(vectors[:, self.order])
        self.reach = _reach(self.vectors, step)

    def join(self, anchors: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Inner products of anchors (down) and rows (across) that reach the anchor's threshold; others are -inf."""
        anchors = anchors[:, self.order]
        reach, low = _reach(anchors, self.step), thresholds.min()
        most, limits, last = reach.max(0), thresholds[:, None], reach.shape[1] - 1
        scores = np.full((len(anchors), len(self.vectors)), -np.inf)
        rows, vectors, partial = np.arange(len(self.vectors)), self.vectors, np.zeros(scores.shape)
        for done in range(last, 0, -1):
            # Norms keep these rows below every threshold from here on: their other dimensions have no postings.
            covered = self.reach[rows, done] * most[done] < low
            if covered.any():
                near = covered & (partial + reach[:, done, None] * self.reach[rows, done] >= limits).any(0) if done < last else np.zeros_like(covered)
                left = slice(0, done * self.step)
                scores[:, rows[near]] = partial[:, near] + anchors[:, left] @ vectors[near, left].T
                rows, vectors, partial = rows[~covered], vectors[~covered], partial[:, ~covered]
            if not len(rows):
                break
            part = slice((done - 1) * self.step, done * self.step)
            partial += anchors[:, part] @ vectors[:, part].T
            alive = (partial + reach[:, done - 1, None] * self.reach[rows, done - 1] >= limits).any(0)
            if alive.mean() < DENSE:
                rows, vectors, partial = rows[alive], vectors[alive], partial[:, alive]
        scores[:, rows] = partial
        return np.where(scores >= limits, scores, -np.inf)


def best_in_windows(index: NormIndex, anchors: np.ndarray, allowed: Callable[[int], np.ndarray], ids: np.ndarray,
                    windows: list[np.ndarray], k: int) -> list[tuple[int, int, int]]:
    """(anchor, window, row) of the ``k`` best rows in each window, with their score; ties go to the smaller id.

    ``windows`` has a table of (lowest, highest) scores for each anchor, and ``allowed`` marks the rows it may get.
    """
    found, longest = [], index.reach[:, -1].max()
    for start in range(0, len(anchors), GROUP):
        # The scores between which each anchor's finds can lie.
        bound = {a: float(np.linalg.norm(anchors[a]) * longest) + 1 for a in range(start, min(start + GROUP, len(anchors)))}
        span = {a: (max(windows[a][:, 0].min(), -b), min(windows[a][:, 1].max(), b)) for a, b in bound.items() if len(windows[a])}
        waiting = [a for a, (low, high) in span.items() if low <= high]
        for turn in range(ROUNDS):
            if not waiting:
                break
            # A 64th of the range below the highest score is searched first, then a 16th, a quarter, and all of it.
            share = 4.0 ** (turn + 1 - ROUNDS)
            floors = np.array([high - share * (high - low) if share < 1 else low for low, high in map(span.get, waiting)])
            unfilled = []
            for a, floor, line in zip(waiting, floors, index.join(anchors[waiting], floors), strict=True):
                near = np.flatnonzero(np.isfinite(line) & allowed(a))
                near = near[np.lexsort((ids[near], -line[near]))]
                picks = [near[(line[near] >= low) & (line[near] <= high)][:k] for low, high in windows[a]]
                if all(len(pick) == k or floor <= max(low, span[a][0]) for pick, (low, _) in zip(picks, windows[a], strict=True)):
                    found += [(a, w, row, line[row]) for w, pick in enumerate(picks) for row in pick]
                else:
                    unfilled.append(a)
            waiting = unfilled
    return found


def _deal(rows: DataFrame, counts: dict[int, tuple[int, int]]) -> tuple[DataFrame, DataFrame]:
    """Blocks of rows, and blocks of anchors (rows with ``asks``), each copied to meet every block of the other kind."""
    def number(which: int) -> Column:
        return F.create_map(*[F.lit(x) for length, n in counts.items() for x in (length, n[which])])[F.size("v")]

    def block(which: int) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(which)), number(which)).cast("int")

    def every(which: int) -> Column:
        return F.explode(F.sequence(F.lit(0), number(which) - 1))

    length = F.size("v").alias("length")
    return (rows.select("id", "label", "v", length, block(0).alias("block"), every(1).alias("part")),
            rows.where("asks").select(*[F.col(c).alias(c) for c in ("id", "label", "v")], length, block(1).alias("part")).select("*", every(0).alias("block")))


def _search(rows: DataFrame, anchors: DataFrame, k: int, same_label: bool, windows_of: Callable[[pd.DataFrame], list[np.ndarray]]) -> DataFrame:
    """``anchor``, ``window``, ``id`` and ``score`` of the ``k`` best rows of each block for each window of each anchor."""
    def search(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(block) and len(asked):
            ids, labels = block["id"].to_numpy(), block["label"].to_numpy()
            names, own = asked["id"].to_numpy(), asked["label"].to_numpy()
            matches = best_in_windows(NormIndex(np.stack(block["v"].to_numpy())), np.stack(asked["v"].to_numpy()),
                                      lambda a: ((labels == own[a]) == same_label) & (ids != names[a]), ids, windows_of(asked), k)
            found = [(names[a], w, ids[row], int(score)) for a, w, row, score in matches]
        return pd.DataFrame(found, columns=["anchor", "window", "id", "score"])

    kind = rows.schema["id"].dataType.simpleString()
    keys = ["length", "block", "part"]
    found = rows.groupBy(*keys).cogroup(anchors.groupBy(*keys)).applyInPandas(search, f"anchor {kind}, window int, id {kind}, score long")
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, lowest: int = 50, highest: int = 95, scale: int = 256,
                        id_column: str = "vec_id", label_column: str = "label", vector_column: str = "embedding",
                        block_rows: int = BLOCK_ROWS, block_anchors: int = BLOCK_ANCHORS) -> DataFrame:
    """Hard negatives of each anchor and positive, by inner product of vectors turned into whole numbers.

    Each component x becomes floor(``scale`` * x), so scores don't depend on the order of additions.
    Anchors are the rows for which ``is_anchor`` holds. An anchor's positives are its ``positives`` best
    rows of the same label. Their hard negatives are the ``negatives`` best rows of other labels that score from
    ``lowest`` to ``highest`` percent of the positive. Equal scores rank by id. Returns anchor_id, positive_id,
    rank, negative_id, positive_score and negative_score; a positive without negatives has no row.

    Rows with a null id, label or vector take no part, nor do empty vectors and those holding a null, NaN or
    infinity. Of repeated ids, the row whose label and vector sort first counts. Only vectors of one length
    are compared. Scores are exact up to 2^53. Other columns don't matter, and an empty table gives an empty one.
    """
    spark = vectors.sparkSession
    values = vectors[vector_column].cast("array<double>")
    usable = vectors.select(vectors[id_column].alias("id"), vectors[label_column].alias("label"), values.alias("v"), is_anchor.alias("asks")).where(
        "id IS NOT NULL AND label IS NOT NULL AND size(v) > 0 AND forall(v, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf'))")
    once = usable.groupBy("id").agg(F.min(F.struct("label", "v", "asks")).alias("row")).select(
        "id", "row.label", F.transform("row.v", lambda x: F.floor(x * scale).cast("double")).alias("v"), "row.asks")
    rows = materialise(once, scratch_path(spark, "labelled-vectors"))
    sizes = rows.groupBy(F.size("v").alias("length")).agg(F.count(F.lit(1)).alias("rows"), F.count_if("asks").alias("anchors")).collect()
    counts = {s["length"]: (-(-s["rows"] // block_rows), max(1, -(-s["anchors"] // block_anchors))) for s in sizes} or {0: (1, 1)}
    blocks, anchors = _deal(rows, counts)
    whole = np.array([[-np.inf, np.inf]])
    near = materialise(_search(blocks, anchors, positives, True, lambda asked: [whole] * len(asked)), scratch_path(spark, "positives"))
    # The window below each positive, in whole numbers; a negative score has none.
    score = F.col("score")
    window = F.struct(F.col("rank").alias("rank"), F.ceil(score * lowest / 100).cast("double").alias("low"), F.floor(score * highest / 100).cast("double").alias("high"))
    below = near.where("score >= 0").groupBy(F.col("anchor").alias("id")).agg(F.sort_array(F.collect_list(window)).alias("windows"))

    def windows_of(asked: pd.DataFrame) -> list[np.ndarray]:
        return [np.array([[w["low"], w["high"]] for w in windows]) for windows in asked["windows"]]

    far = _search(blocks, anchors.join(below, "id"), negatives, False, windows_of).select(
        "anchor", (F.col("window") + 1).alias("positive_rank"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    known = near.select("anchor", F.col("rank").alias("positive_rank"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return far.join(known, ["anchor", "positive_rank"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score")
