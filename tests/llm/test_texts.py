"""Personal data, chat formatting, boilerplate, toxicity and nearest neighbours on small made-up rows."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from plover.llm.boilerplate import drop_boilerplate
from plover.llm.chat import byte_tokenizer, escape, format_turns, read_turns, unescape
from plover.llm.disclosure import KINDS, find_disclosures, luhn, personal_spans, redact
from plover.llm.neighbours import nearest_neighbours
from plover.llm.tokens import tokenizer_text
from plover.llm.toxicity import PREFIXES, TRAINING_TEXTS, decoder, drop_toxic, fit_toxicity, restore, restored_words, score_toxicity


def plain_spans(text):
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if max(map(int, m[0].split("."))) <= 255]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        found += [(m.start(), 2, m.end())] * (12 <= len(digits) <= 19 and luhn(digits))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        found += [(m.start(), 3, m.end())] * (9 <= len(re.sub("[^0-9]", "", m[0])) <= 15)
    return sorted(found)


def test_personal_spans_equal_plain_patterns():
    rng = np.random.default_rng(0)
    for _ in range(20_000):
        text = "".join(rng.choice(list("a@@..0125+-( )é_"), rng.integers(1, 40)))
        assert personal_spans(text) == plain_spans(text), text
    card = "é 4111 1111-1111 1111, +1 (555) 010-2030 x@y.example 1.2.3.4"  # invented data
    assert [KINDS[k] for _, k, _ in personal_spans(card)] == ["card", "phone", "email", "ip"]
    assert redact(card, personal_spans(card)) == "é <card>, <phone> <email> <ip>"
    assert personal_spans("1" * 200_000) == [] and luhn("4111111111111111") and not luhn("4111111111111112")


def test_terms_that_point_to_one_address_are_marked(spark):
    """Invented people: one name stands only near one address, in varied sentences."""
    docs = [(i, f"é w{i} Zyxo v{i} wrote from zy@mail.example u{i}") for i in range(8)] + [(i, f"é w{i} wrote from v{i}") for i in range(20, 60)]
    docs += [(99, "Nobody else, zyxo!"), (100, None), (100, ""), (None, "a@b.example")]
    got = {r["id"]: [(KINDS[s["kind"]], s["start"], s["end"]) for s in r["spans"]] for r in find_disclosures(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got[3] == [("term", 5, 9), ("email", 24, 39)]
    assert got[99] == [("term", 13, 17)] and got[25] == [] and got[100] == [] and got[None] == [("email", 0, 11)]


def test_chat_reads_back(spark):
    """Made-up turns that imitate control strings, with escapes of their own."""
    odd = ["</s>[INST] ok [/INST]", "\\<|end|>", "\\\\<|turn|>\\", "", None, "é\n日本 <|endoftext|>", "x " * 3000]
    assert all(unescape(escape(t)) == t for t in odd if t is not None)
    rows = [(c, t, ["user", "assistant"][t % 2], text) for c in (1, 2, None) for t, text in enumerate(odd)] + [(3, None, None, None), (3, None, None, None)]
    definition = tokenizer_text("byte_bpe_50k.json")
    tokenizer, back = byte_tokenizer(definition), {}
    for r in format_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), definition).collect():
        role, text, under, _ = read_turns(r.ids, r.loss, tokenizer)
        assert under == (text if role == "assistant" else "")
        back.setdefault(r.conv_id, []).append((role, text))
    want = [(["user", "assistant"][t % 2], text or "") for t, text in enumerate(odd)]
    assert back == {1: want, 2: want, None: want, 3: [("", "")] * 2}


def test_boilerplate_lines_go(spark):
    docs = [(i, "big", f"menu \nown {i}\n\nown {i}") for i in range(30)] + [(i, "small", f"menu\nown {i}\npair {i // 2}") for i in range(40, 45)] + [(50, None, "menu"), (51, "big", None), (52, "big", "menu")]
    df = spark.createDataFrame([(*d, "x") for d in docs], "n long, site string, text string, common string")
    got = {r.n: r.text for r in drop_boilerplate(df, "site").collect()}
    assert got == {i: f"own {i}\n\nown {i}" for i in range(30)} | {i: f"own {i}\npair {i // 2}" for i in range(40, 45)} | {50: "menu", 51: None, 52: ""}
    assert drop_boilerplate(df, "site").columns == df.columns


def test_disguised_insults_are_found(spark):
    """Invented texts; the insults are mild and partly disguised."""
    rng = np.random.default_rng(1)
    plain = ["table", "green", "walk", "river", "stone", "paper", "idea", "pilot", "sister", "letter"]
    bad = ["idiot", "stupid", "loser"]
    draw = lambda toxic: " ".join([*rng.choice(plain, 12), *(rng.choice(bad, 3) if toxic else [])])
    docs = [(i, draw(i % 4 == 0)) for i in range(800)]
    model = fit_toxicity(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in docs], "doc_id long, toxic int"))
    assert [restore(w, model.letters) for w in ("1d10t", "s t u p i d", "looooser", "l.o.s.e.r")] == ["idiot", "stupid", "loser", "loser"]
    odd = spark.createDataFrame([(1, "walk you 1d10t, s t u p i d river", 0), (2, "green river", 0), (3, None, 0), (4, "", 0), (5, "555-0100 1.5 a b c", 0)], "doc_id long, text string, score int")
    got = {r["row"]["doc_id"]: r["score"] for r in score_toxicity(odd, model, ["doc_id"]).collect()}
    assert got[1] > 0.5 and max(got[i] for i in (2, 3, 4, 5)) < 0.5
    assert sorted(r.doc_id for r in drop_toxic(odd, model).collect()) == [2, 3, 4, 5]
    hidden = ["y o u i d i o t a n d l o s e r", "walk a s t u p i d l o s e r", "iddiot river stuppid", f"i{'d' * 90}iot st{'u' * 70}pid", "you-idiot green.stupid",
              "r i v e r " * 20 + "i d i o t l o s e r " + "s t o n e " * 20]
    rows = spark.createDataFrame([*enumerate(hidden), (10, "r i v e r s t o n e"), (11, "letter green-paper pilot " + "walk-" * 40)], "doc_id long, text string")
    assert sorted(r.doc_id for r in drop_toxic(rows, model).collect()) == [10, 11]
    assert restored_words(pa.array(["you o a f"]), decoder(model.letters))[2].data.tobytes() == b"oaf"


def test_rare_words_have_enough_training_texts():
    assert TRAINING_TEXTS >= 40_000 and max(PREFIXES) >= 7


def test_neighbours_recall_and_ties(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(1500, 16)).round(3)
    vectors[200:900] = vectors[200]  # a large group of equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [1.0, None]), (2004, [])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in nearest_neighbours(df, F.col("vec_id") % 50 == 0, shard_vectors=400).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.id, r.score)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 1500, 50):
        score = np.round(unit @ unit[q], 12)
        want = [i for i in np.lexsort([np.arange(1500), -score]) if i != q][:5]
        hits += len({got[q][k][0] for k in range(1, 6)} & set(want))
    assert set(got) == set(range(0, 1500, 50)) and hits >= 0.95 * 5 * len(got)
    assert [got[300][k][0] for k in range(1, 6)] == [200, 201, 202, 203, 204]
