"""Benchmark passages against a direct search of every window."""

from __future__ import annotations

import random
import re
import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F

from plover.llm.decontamination import Benchmark, drop_contaminated, find_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def expected(text, items, size=13):
    words, hit, found = words_of(text), set(), set()
    for item, body in items:
        asked = words_of(body)
        width = min(size, len(asked))
        for i in range(len(asked) - width + 1) if asked else ():
            for j in range(len(words) - width + 1):
                if words[j : j + width] == asked[i : i + width]:
                    hit.update(range(j, j + width))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


def tables(spark):
    """Made-up texts over a tiny vocabulary, so that passages overlap and repeat."""
    rng = random.Random(7)
    vocabulary = ["a", "B", "é", "to", "x1", "averyveryverylongword", "of"]
    draw = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, draw(rng.choice([0, 2, 5, 13, 14, 40]))) for i in range(12)] + [(12, None), (13, "..."), (14, "solo")]
    long = draw(30)
    items += [(20, long), (21, long)]
    docs = [(i, draw(rng.choice([0, 1, 30, 200]))) for i in range(30)]
    docs += [(40, None), (41, ""), (42, f"{draw(300)}, {long.upper()}. {draw(9)}"), (43, long), (43, long), (None, "solo " * 3)]
    docs += [(50, long[: len(long) // 2]), (51, long[len(long) // 2 :])]
    return docs, items


def test_matches_direct_search(spark):
    docs, items = tables(spark)
    left = spark.createDataFrame([(*d, "kept") for d in docs], "doc_id long, text string, n_words string")
    right = spark.createDataFrame(items, "item_id long, text string")
    want = sorted(((i, *expected(t, items)) for i, t in docs), key=str)
    for limit in (8 << 20, 200):  # one block, then many
        rows = find_passages(left, right, ["doc_id", "n_words"], block_bytes=limit).collect()
        assert all(r.row.n_words == "kept" for r in rows)
        got = sorted(((r.row.doc_id, r.n_words, r.n_hit, sorted({m.item_id for m in r.matches})) for r in rows), key=str)
        assert got == want
        for r in rows:
            text = dict(docs)[r.row.doc_id]
            for m in r.matches:
                body = words_of(dict(items)[int(m.item_id)])
                assert words_of(text)[m.doc_word : m.doc_word + m.words] == body[m.item_word : m.item_word + m.words]


def test_drops_contaminated_documents_only(spark):
    docs, items = tables(spark)
    left = spark.createDataFrame(docs, "doc_id long, text string")
    right = spark.createDataFrame(items, "item_id long, text string")
    clean = [d for d in docs if not (lambda n, h, _: h and 20 * h >= n)(*expected(d[1], items))]
    assert sorted(map(str, map(tuple, drop_contaminated(left, right).collect()))) == sorted(map(str, clean))
    assert drop_contaminated(left, right.where("false")).count() == len(docs)
    assert drop_contaminated(left.where("false"), right).columns == ["doc_id", "text"]
    assert drop_contaminated(left.withColumn("text", F.lit(None).cast("string")), right).count() == len(docs)


def test_repeated_words_stay_cheap():
    """Made-up tables of numbers: an item of 2,000 zeros against 250,000 zeros."""
    benchmark = Benchmark(["zeros", "mixed"], ["0 " * 2000, "1 " + "0 " * 20], 13)
    tracemalloc.start()
    n_words, matches = benchmark.matches(pa.array(["0 " * 250_000, "0 " * 12, "9 1 " + "0 " * 20]))
    assert tracemalloc.get_traced_memory()[1] < 300 << 20
    tracemalloc.stop()
    assert n_words.to_pylist() == [250_000, 12, 22]
    long, short, copy = matches.to_pylist()
    covered = set()
    for m in long:
        covered.update(range(m["doc_word"], m["doc_word"] + m["words"]))
    assert len(covered) == 250_000 and max(m["words"] for m in long) == 2000 and short == []
    assert {"item_id": "mixed", "item_word": 0, "doc_word": 1, "words": 21} in copy


def test_passages_are_as_long_as_they_can_be():
    """Made-up words: the item has one stretch twice, and the text copies the second with what follows it."""
    twice, tail = " ".join(f"w{i}" for i in range(13)), " ".join(f"t{i}" for i in range(5))
    _, matches = Benchmark(["a"], [f"{twice} x {twice} {tail}"], 13).matches(pa.array([f"y {twice} {tail} z"]))
    assert {"item_id": "a", "item_word": 14, "doc_word": 1, "words": 18} in matches.to_pylist()[0]
