"""Licence findings in made-up texts, against a plain search over all rules and pairs of findings."""

import re

from plover.llm import jobs
from plover.llm.license_rules import PHRASES, read_rules
from plover.llm.licenses import find_licenses

TEXTS = [
    "Released under the MIT License.", "released UNDER the mit license under the MIT license", None, "", " ... ", "cc BY-nc cc by NC-SA 4.0",
    "GNU Lesser General Public License version 2.1; see also the GNU General Public License",
    "Licensed under the Apache License, Version 2.0 (the License)\n# SPDX-License-Identifier: Apache-2.0",
    "unter mit Lizenz: der mit Abstand beste Text", "apache license version 2é", "the mit license " * 3000, "All rights reserved", "mit", "license",
]


def _words(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def _plain(text):
    """Every rule at every word, and containment by comparing all findings."""
    words, found = _words(text), []
    for order, rule in enumerate(read_rules()):
        for start in range(len(words)):
            if match := re.match(rule.pattern, " ".join(words[start:start + 40])):
                found.append((start, start + len(match[0].split(" ")), rule.priority, order, rule.label))
    kept = {f[4] for f in found if not any(
        o[0] <= f[0] and o[1] >= f[1] and (o[2], o[1] - o[0]) >= (f[2], 0) and o != f and (o[:2] != f[:2] or (-o[2], o[3]) < (-f[2], f[3]))
        for o in found)}
    phrases = [(i, label) for i in range(len(words)) for phrase, label in PHRASES.items() if words[i:i + len(phrase.split())] == phrase.split()]
    return len(words), phrases, kept


def test_findings_equal_a_plain_search(spark):
    texts = [t for t in TEXTS if len(t or "") < 1000]
    rows = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)], "doc_id long, text string, words string, found int")
    got = {r["row"]["doc_id"]: r for r in find_licenses(rows, ["doc_id", "words"]).collect()}
    for i, text in enumerate(texts):
        count, phrases, kept = _plain(text)
        assert got[i]["n_words"] == count and [(p["start"], p["label"]) for p in got[i]["phrases"]] == phrases
        assert {k["label"] for k in got[i]["licenses"]} | {p[1] for p in phrases} == kept | {p[1] for p in phrases}, text
        assert (got[i]["confidence"] > 0) == bool(kept)


def test_longer_finding_explains_those_inside(spark):
    text = "GNU Lesser General Public License version 2.1"
    (row,) = find_licenses(spark.createDataFrame([(1, text)], "id int, text string"), ["id"]).collect()
    assert [k["label"] for k in row["licenses"]] == ["lgpl-2.1"]


def test_hundreds_of_rules_with_literal_gates():
    rules = read_rules()
    assert len(rules) > 250 and all(re.compile(r.pattern) and r.word in r.pattern for r in rules)


def test_report_per_document(spark, scratch):
    folder = scratch("tables")
    rows = [*enumerate(TEXTS), (None, "the MIT License"), (1, TEXTS[1])]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    found = jobs.document_licenses(spark, folder).collect()
    assert len(found) == len(rows)
    got = {r["doc_id"]: tuple(r)[1:] for r in found}
    assert got[1] == (9, 2, 1, 5, "mit", "mit", 0.95)
    assert got[2] == (0, 0, None, None, "", "", 0.0)
    assert got[5][:6] == (9, 2, 0, 3, "cc-by-nc", "cc-by-nc,cc-by-nc-sa")
    assert got[9][1] == 0 and got[10][0] == 9000 and got[10][5] == "mit"
    assert got[None][5] == "mit" and jobs.document_licenses(spark, folder).where("false").count() == 0
