"""Terms that disclose an entity: signatures, rare words, near copies and whole windows. All people are invented."""

import hashlib
import math
import re

from plover.llm.disclosure import KINDS, find_disclosures, sanitise
from plover.llm.jobs import personal_data

SCHEMA = "doc_id long, text string"


def _terms(spark, docs, **options):
    rows = find_disclosures(spark.createDataFrame(docs, SCHEMA), **options).collect()
    texts = dict(docs)
    return {texts[r["id"]][s["start"] : s["end"]].lower() for r in rows for s in r["spans"] if KINDS[s["kind"]] == "term"}


def _filler(i, n=12):
    return " ".join(f"common{(i * 7 + j * 3) % 40}" for j in range(n))


def test_a_name_in_a_fixed_signature_is_marked(spark):
    docs = [(i, f"{_filler(i)} regards Jane Qorv jq@mail.example") for i in range(3)] + [(i, f"{_filler(i)} regards") for i in range(10, 60)]
    assert _terms(spark, docs) == {"jane", "qorv"}


def test_terms_equal_a_plain_count(spark):
    """Few texts with long words, so that 25 words reach far; each text is unlike the others."""
    docs = [(i, " ".join([f"a{i}"] * 5 + ["far" + "x" * 90] + [f"{'long' * 8}{i}w{j}" for j in range(i)] + [f"m{i % 3}@mail.example", f"t{i % 4}"])) for i in range(1, 40)]
    words = {i: re.findall("[0-9a-z]+", t) for i, t in docs}
    near = {}
    for i, text in docs:
        entity = f"m{i % 3}"
        near.setdefault(entity, {})[i] = set(re.findall("[0-9a-z]+", text[: text.index(entity + "@")])[-25:]) | {f"t{i % 4}"}
    want = set()
    for texts in near.values():
        information = math.log(len(docs) / len(texts))
        for term in set().union(*texts.values()):
            together, held = sum(term in t for t in texts.values()), sum(term in w for w in words.values())
            if together >= 2 and information + math.log(together / held) >= 0.3 * information:
                want.add(term)
    assert _terms(spark, docs, threshold=0.3) == want


def test_copies_of_one_text_are_one_source(spark):
    docs = [(i, f"{_filler(1)} rareword x@mail.example") for i in range(5)] + [(i, _filler(i)) for i in range(10, 40)]
    assert _terms(spark, docs) == set()


def test_sanitised_texts_keep_all_else(spark):
    docs = [(i, f"{_filler(i)} Qorv, jq@mail.example", "kept") for i in range(3)] + [(i, _filler(i), "kept") for i in range(10, 60)] + [(99, None, None), (99, "", None)]
    table = spark.createDataFrame(docs, "row long, text string, spans string")
    got = sorted(map(tuple, sanitise(table).collect()), key=str)
    assert got == sorted([(i, t and t.replace("Qorv", "").replace("jq@mail.example", "<email>"), k) for i, t, k in docs], key=str)
    assert sanitise(table.where("false")).collect() == [] and sanitise(table).columns == table.columns


def test_each_kind_is_counted_apart(spark, scratch):
    """Invented addresses and numbers."""
    folder = scratch("personal")
    texts = [(1, "a@b.example 1.2.3.4 5.6.7.8 c@d.example"), (2, "4111 1111 1111 1111"), (3, "x@y.example +1 (555) 010-2030"), (4, None)]
    spark.createDataFrame(texts, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    got = {r["doc_id"]: r for r in personal_data(spark, folder).collect()}
    assert {i: tuple(r)[1:5] for i, r in got.items()} == {1: (2, 2, 0, 0), 2: (0, 0, 1, 0), 3: (1, 0, 0, 1), 4: (0, 0, 0, 0)}
    places = {1: "email:0:11,ip:12:19,ip:20:27,email:28:39", 2: "card:0:19", 3: "email:0:11,phone:12:29", 4: ""}
    assert {i: r["base_sha256"] for i, r in got.items()} == {i: hashlib.sha256(s.encode()).hexdigest() for i, s in places.items()}
