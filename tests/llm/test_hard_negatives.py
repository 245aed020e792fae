"""Hard negatives against scores of all pairs, on made-up vectors."""

import math

import numpy as np
import pytest

from plover.llm.hard_negatives import NormIndex, mine_hard_negatives
from pyspark.sql import functions as F

SCHEMA = "vec_id long, label int, embedding array<double>, id string, score int"


def _rows(count, seed):
    """Clustered vectors with copies, ties and rows that must take no part."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, 20))
    rows = [(i, int(rng.integers(4)), (centres[i % 6] + 0.4 * rng.normal(size=20)).round(2).tolist(), "x", 0) for i in range(count)]
    rows += [(count + i, i % 3, rows[0][2], "x", 0) for i in range(40)]
    odd = [None, [], [None] * 20, [math.nan] * 20, [math.inf] * 20]
    rows += [(5000 + i, 1, v, "x", 0) for i, v in enumerate(odd)]
    return rows + [(6000, None, rows[0][2], "x", 0), (None, 1, rows[0][2], "x", 0), rows[3], (7000, 1, [1.0, 2.0], "x", 0)]


def _plain(rows, asks):
    seen = {i: (label, np.floor(256 * np.array(v))) for i, label, v, *_ in rows
            if i is not None and label is not None and v and len(v) == 20 and all(x is not None and math.isfinite(x) for x in v)}
    found = set()
    for a in filter(asks, seen):
        score = {i: int(seen[a][1] @ v) for i, (_, v) in seen.items() if i != a}
        ranked = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in ranked if seen[i][0] == seen[a][0]][:5]:
            hard = [i for i in ranked if seen[i][0] != seen[a][0] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]][:3]
            found |= {(a, p, r + 1, n, score[p], score[n]) for r, n in enumerate(hard)}
    return found


@pytest.mark.parametrize("block_rows", [64, 10_000])
def test_equals_scores_of_all_pairs(spark, block_rows):
    rows = _rows(400, block_rows)
    table = spark.createDataFrame(rows, SCHEMA)
    got = [tuple(r) for r in mine_hard_negatives(table, F.col("vec_id") % 10 == 0, block_rows=block_rows, block_anchors=15).collect()]
    assert len(got) == len(set(got)) and set(got) == _plain(rows, lambda i: i % 10 == 0) and len(got) > 100


def test_empty_table(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0


def test_join_finds_all_above_the_threshold_and_nothing_else():
    rng = np.random.default_rng(1)
    rows = np.floor(256 * rng.normal(size=(500, 50)) * rng.exponential(size=(500, 1)))
    anchors = rows[:20]
    scores = anchors @ rows.T
    for share in (0.99, 0.5, 0.0, -1.0):
        limits = np.quantile(scores, max(share, 0), axis=1) if share >= 0 else np.full(20, -np.inf)
        assert np.array_equal(NormIndex(rows, step=8).join(anchors, limits), np.where(scores >= limits[:, None], scores, -np.inf))
