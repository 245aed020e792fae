"""Fill-in-the-middle examples against plain string slicing, and exact round trips of odd texts."""

import hashlib
import re

import pytest

from plover.llm import jobs
from plover.llm.fill_in_middle import Marks, Piece, cut, fill_in_middle, restore_texts

# Made-up texts: line ends of all kinds, characters of one to four bytes, marks and halves of marks.
TEXTS = ["a\nbé\nc", "x\n", None, "", "hi <P> there\n", "\n\n\nq", "one\r\ntwo\n<S\n>M>", "😀\n<P\n>é", "line\n" * 50_000, "no end", "<M", "a\nb\nc\n", "a\nb\nc\n"]


def _plain(doc_id, text):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digits = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digits[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 50:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_examples_equal_slicing_and_read_back(spark, scratch):
    folder = scratch("tables")
    rows = [(i + 13 * k, t) for k in range(4) for i, t in enumerate(TEXTS)] + [(None, TEXTS[0]), (0, TEXTS[0])]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    got = sorted(map(tuple, jobs.fill_in_middle_documents(spark, folder).collect()), key=repr)
    want = sorted(((i, *(p := _plain(i, t))[:4], _sha(p[4]), _sha(t or "")) for i, t in rows), key=repr)
    assert got == want and {r[2] for r in got} == {"plain", "psm", "spm"}


def test_texts_come_back_beside_clashing_columns(spark):
    rows = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(TEXTS)], "doc_id long, text string, form string, key string")
    examples = fill_in_middle(rows, ["doc_id", "form", "text"], rate=60, marks=("[p]", "(s)", "{m}"))
    back = restore_texts(examples, ["row.doc_id"], marks=("[p]", "(s)", "{m}"))
    assert {r["row"]["doc_id"]: r["text"] for r in back.collect()} == {i: t or "" for i, t in enumerate(TEXTS)}
    assert fill_in_middle(rows.where("false"), ["doc_id"]).count() == 0


def test_cut_splits_only_the_piece_at_the_place():
    pieces = [Piece(0, 0, 4), Piece(0, 10, 16)]
    assert cut(pieces, 6) == ([Piece(0, 0, 4), Piece(0, 10, 12)], [Piece(0, 12, 16)])
    assert cut(pieces, 10) == (pieces, [])


def test_ambiguous_marks_are_refused():
    with pytest.raises(ValueError):
        Marks(("aa", "b", "c"))
