"""Removal of repeated passages against a direct search of all windows."""

from __future__ import annotations

import random
import re

from plover.llm.repeated_passages import remove_repeated_passages


def expected(docs, size=13):
    split = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in docs]
    first = {}
    for i, words in split:
        for j in range(len(words) - size + 1):
            if i is not None:
                first[tuple(words[j : j + size])] = min(i, first.get(tuple(words[j : j + size]), i))
    rows = []
    for i, words in split:
        gone = {k for j in range(len(words) - size + 1) if i is not None and first[tuple(words[j : j + size])] < i for k in range(j, j + size)}
        rows.append((i, " ".join(w for k, w in enumerate(words) if k not in gone), len(words), len(gone)))
    return sorted(rows, key=str)


def test_matches_direct_search(spark):
    """Made-up texts that share passages of all lengths, in all orders, with odd white space."""
    rng = random.Random(5)
    draw = lambda n: [rng.choice(["a", "b", "é", "A", "the", "x\x85y", "longer-word", "日本"]) + str(rng.randrange(9)) for _ in range(n)]
    shared = [draw(n) for n in (12, 13, 14, 30, 200)]
    docs = []
    for i in range(60):
        words = draw(rng.randrange(40))
        for _ in range(rng.randrange(4)):
            words += rng.choice(shared)[rng.randrange(8) :] + draw(rng.randrange(20))
        docs.append((i * 7 % 60, rng.choice([" ", "\n", "\t \r"]).join(words)))
    text = docs[5][1]
    docs += [(70, None), (71, ""), (72, " \n "), (None, text), (90, text), (90, text), (90, text + " more"), (91, " ".join(["a"] * 50)), (92, " ".join(["a"] * 50))]
    df = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, seen int").repartition(5)
    want = expected(docs)
    for size in (24 << 20, 3000):
        got = sorted(map(tuple, remove_repeated_passages(df, share_bytes=size).collect()), key=str)
        assert got == want
    assert remove_repeated_passages(df.where("false")).count() == 0
