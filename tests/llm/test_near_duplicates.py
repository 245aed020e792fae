"""Near-duplicate groups against a direct comparison of all shingle sets."""

from __future__ import annotations

import random
import re

import pytest

from plover.llm.components import connected_components
from plover.llm.near_duplicates import BAND_LOSS, band_loss, band_width, drop_near_duplicates, near_duplicate_classes


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} or ({tuple(words)} if words else set())


def expected(docs, percent, width):
    sets = [(i, shingles(t, width)) for i, t in docs]
    group = {i: i for i, _ in docs}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for x, (i, a) in enumerate(sets):
        for j, b in sets[:x]:
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                group[max(top(i), top(j))] = min(top(i), top(j))
    return sorted((i, len(s), top(i)) for i, s in sets)


def made_up_docs():
    """Families of edited copies, chains of small edits, exact copies, short and odd texts."""
    rng = random.Random(3)
    draw = lambda n: [rng.choice("abcdefghijklmnopqrstuvwxyz") + str(rng.randrange(300)) for _ in range(n)]
    texts = [None, "", " \n\t", "one", "One", "one two", "ONE\ttwo", "one two three", "é è", "é è"]
    for size in (12, 60, 300):
        base = draw(size)
        for _ in range(25):
            edited = list(base)
            for _ in range(rng.randrange(max(2, size // 25))):
                edited[rng.randrange(size)] = draw(1)[0]
            texts.append(" ".join(edited))
        texts += [" ".join(base).upper()] * 3
        for _ in range(10):
            base = [*base[1:], *draw(1)]
            texts.append("\n".join(base))
    texts += [" ".join(draw(rng.randrange(1, 80))) for _ in range(40)]
    rng.shuffle(texts)
    return list(enumerate(texts, 100))


@pytest.mark.parametrize(("percent", "width"), [(85, 3), (80, 5)])
def test_groups_match_direct_comparison(spark, percent, width):
    docs = made_up_docs()
    df = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, component string")
    want = expected(docs, percent, width)
    got = sorted(map(tuple, near_duplicate_classes(df, percent, width).collect()))
    assert got == want
    if width == 5:
        kept = drop_near_duplicates(df)
        assert kept.columns == df.columns
        assert sorted(r.doc_id for r in kept.collect()) == [i for i, _, c in want if i == c]


def test_lone_pairs_at_the_limit_are_found(spark):
    """Made-up pairs that share just over 60 or 80 percent of their words, and nothing with other pairs."""
    assert all(band_loss(p, band_width(p)) <= BAND_LOSS for p in range(5, 101))
    for percent, own in ((60, 100), (80, 44)):
        text = lambda pair, side: " ".join([*(f"p{pair}w{i}" for i in range(400 - own)), *(f"p{pair}s{side}w{i}" for i in range(own))])
        docs = spark.createDataFrame([(2 * pair + side, text(pair, side)) for pair in range(60) for side in (0, 1)], "doc_id long, text string")
        got = {r.id: r.component for r in near_duplicate_classes(docs, percent, 1).collect()}
        assert got == {i: i - i % 2 for i in range(120)}


def test_empty_table_null_and_repeated_ids(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (2, "A b c d e f"), (3, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(tuple, near_duplicate_classes(df).collect()), key=str)
    assert got == sorted([(1, 4, 1), (1, 4, 1), (None, 4, None), (2, 4, 1), (3, 0, 3)], key=str)
    assert drop_near_duplicates(df).count() == 4
    assert near_duplicate_classes(df.where("false")).count() == 0


def test_components_of_chain_star_and_loop(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 200), (None, 5)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)} | {200: 200}
