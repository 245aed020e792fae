"""Drift of landed posts against a plain computation over all terms."""

import collections
import datetime as dt
import math
import re

import pytest
from conftest import table_dir

from plover.plans import drift, sentiment


def _plain_drift(p, q):
    p_all, q_all, total = sum(p.values()), sum(q.values()), 0.0
    for term in p.keys() | q.keys():
        a, b = p[term] / p_all, q[term] / q_all
        total += (a * math.log2(2 * a / (a + b)) if a else 0) + (b * math.log2(2 * b / (a + b)) if b else 0)
    return total / 2


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_weeks_equal_a_plain_computation(spark, scale):
    folder = table_dir(scale)
    known = collections.Counter({r["term"]: r["term_count"] for r in sentiment.build_vocabulary(spark, folder).collect()})
    latest = {}
    for r in spark.read.parquet(f"{folder}/posts.parquet").collect():
        order = (r["ingested_at"], r["text"] is not None, r["text"] or "", r["lang"] is not None, r["lang"] or "")
        if r["post_id"] not in latest or latest[r["post_id"]][0] < order:
            latest[r["post_id"]] = order, r
    terms, posts = collections.defaultdict(collections.Counter), collections.Counter()
    for _, r in latest.values():
        if r["text"] is not None:
            day = r["created_at"].date()
            key = day - dt.timedelta(day.weekday()), r["lang"]
            posts[key] += 1
            kept = " ".join(w for w in re.split(r"\s+", r["text"]) if not w.startswith("@"))
            terms[key].update(re.findall(r"\w\w+", kept.lower()))
    got = {(r["week"], r["lang"]): r for r in drift.watch_classifier_drift(spark, folder).collect()}
    assert {k: r["posts"] for k, r in got.items()} == posts
    for key, r in got.items():
        n = sum(terms[key].values())
        assert r["terms"] == n and 0 <= r["negative"] <= r["posts"]
        if n:
            assert r["unknown_share"] == pytest.approx(sum(c for t, c in terms[key].items() if t not in known) / n)
            assert r["drift"] == pytest.approx(_plain_drift(terms[key], known))
        else:
            assert r["unknown_share"] is None and r["drift"] is None


def test_same_shares_and_nothing_in_common(spark):
    terms = spark.createDataFrame([("a", "x"), ("a", "y"), (None, "z")], "g string, term string")
    known = spark.createDataFrame([("x", 3), ("y", 3)], "term string, term_count long")
    assert {r["g"]: (r["unknown_share"], r["drift"]) for r in drift.term_drift(terms, known, ["g"]).collect()} == {"a": (0.0, 0.0), None: (1.0, 1.0)}
