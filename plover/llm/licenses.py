"""Licence notices in texts, found by ordered signature rules.

A text is cut into lower-cased words. Rules are gated: a rule's regular expression is tried only
where its gate word stands, on the words around that place, so a text without any gate word costs one
set lookup. Findings that lie within another of the same or a higher priority are dropped, so
"GNU Lesser General Public License" isn't reported as a GPL as well. Everything is a column
expression on one row: no shuffle, and no pairs of findings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plover.llm.license_rules import LONGEST, PHRASES, Rule, read_rules

#: Anything but ASCII digits, lower-case ASCII letters and non-ASCII characters separates words.
SEPARATOR = r"[\x00-/:-`{-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: How sure a finding of each priority is.
CONFIDENCE = {1: 0.5, 2: 0.8, 3: 0.95}
_FOUND = "array<struct<start:int,till:int,order:int,label:string,priority:int,phrase:boolean>>"


def _phrase_rules(phrases: dict[str, str]) -> list[Rule]:
    """A phrase as a rule of the highest priority, gated by its longest word."""
    rules = []
    for phrase, label in phrases.items():
        words = phrase.split(" ")
        lead = words.index(max(words, key=len))
        rules.append(Rule(label, 3, words[lead], lead, f"^{phrase}(?![^ ])"))
    return rules


def _rules_by_word(rules: list[Rule], phrases: int) -> Column:
    """The rules as a constant map from gate word to structs; the first ``phrases`` ones are always reported."""
    by_word: dict[str, list[Column]] = {}
    for order, rule in enumerate(rules):
        by_word.setdefault(rule.word, []).append(F.struct(
            F.lit(order).alias("order"), F.lit(rule.label).alias("label"), F.lit(rule.priority).alias("priority"),
            F.lit(rule.lead).alias("lead"), F.lit(rule.pattern).alias("pattern"), F.lit(order < phrases).alias("phrase")))
    return F.create_map(*[part for word, found in by_word.items() for part in (F.lit(word), F.array(*found))])


def _try_rule(words: Column, place: Column, rule: Column) -> Column:
    """The finding of one rule at one gate word; ``till`` is the place behind its last word, 0 if there is none."""
    start = place - rule["lead"]
    around = F.array_join(F.slice(words, F.greatest(start, F.lit(0)) + 1, F.lit(LONGEST)), " ")
    match = F.when(start >= 0, F.call_function("regexp_extract", around, rule["pattern"], F.lit(0))).otherwise("")
    length = F.when(match == "", 0).otherwise(F.size(F.split(match, " ")))
    return F.struct(start.alias("start"), F.when(length > 0, start + length).otherwise(0).alias("till"), rule["order"].alias("order"),
                    rule["label"].alias("label"), rule["priority"].alias("priority"), rule["phrase"].alias("phrase"))


def _unexplained(found: Column) -> Column:
    """The first place of each label that no other finding explains, in one sweep from left to right.

    ``reach`` holds how far the findings so far extend, by priority. A later finding that ends within
    the reach of its own or a higher priority lies inside an earlier one.
    """
    ordered = F.array_sort(found, lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).when(
        a["till"] != b["till"], b["till"] - a["till"]).when(a["priority"] != b["priority"], b["priority"] - a["priority"]).otherwise(a["order"] - b["order"]))
    kept_type = "array<struct<label:string,start:int,till:int,priority:int>>"
    empty = F.struct(F.array_repeat(F.lit(0), 3).alias("reach"), F.array().cast(kept_type).alias("kept"))

    def step(state: Column, item: Column) -> Column:
        explained = F.exists(F.slice(state["reach"], item["priority"], F.lit(3)), lambda till: till >= item["till"])
        known = F.exists(state["kept"], lambda k: k["label"] == item["label"])
        row = F.struct(item["label"].alias("label"), item["start"].alias("start"), item["till"].alias("till"), item["priority"].alias("priority"))
        reach = F.transform(state["reach"], lambda till, i: F.when(i + 1 == item["priority"], F.greatest(till, item["till"])).otherwise(till))
        return F.struct(reach.alias("reach"), F.when(explained | known, state["kept"]).otherwise(F.concat(state["kept"], F.array(row))).alias("kept"))

    return F.aggregate(ordered, empty, step, lambda state: state["kept"])


def find_licenses(docs: DataFrame, keep: list[str], text_column: str = "text", phrases: dict[str, str] = PHRASES,
                  signatures: list[Rule] | None = None) -> DataFrame:
    """Licence findings of every text, beside ``row``, a struct of the ``keep`` columns.

    - ``n_words``: words of the text; null and empty texts have none
    - ``phrases``: every place of the given phrases (``start``, ``till``, ``label``), from left to right
    - ``licenses``: for each licence found, its label and first place, in the order of the text
    - ``confidence``: that of the surest finding, from 0 to 1; 0 without any

    Words are counted from 0. Whole texts are read, however long, and each row is judged alone, so
    repeated rows give repeated results and an empty table an empty one. Other columns don't matter.
    """
    always = _phrase_rules(phrases)
    rules = always + (read_rules() if signatures is None else signatures)
    gates = sorted({rule.word for rule in rules})
    by_word = _rules_by_word(rules, len(always))
    text = F.translate(F.coalesce(docs[text_column], F.lit("")), _UPPER, _LOWER)
    words = docs.select(F.struct(*[docs[c].alias(c) for c in keep]).alias("row"), F.array_remove(F.split(text, SEPARATOR), "").alias("words"))
    places = words.select("row", "words", F.when(
        F.arrays_overlap("words", F.array(*map(F.lit, gates))),
        F.array_compact(F.transform("words", lambda word, i: F.when(word.isin(gates), i)))).alias("places"))
    found = F.flatten(F.transform("places", lambda place: F.filter(
        F.transform(F.element_at(by_word, F.get("words", place)), lambda rule: _try_rule(F.col("words"), place, rule)), lambda f: f["till"] > 0)))
    judged = places.select("row", F.size("words").cast("long").alias("n_words"), F.coalesce(found, F.array().cast(_FOUND)).alias("found"))
    listed = judged.select("row", "n_words", F.array_sort(F.transform(F.filter("found", lambda f: f["phrase"]), lambda f: F.struct(
        f["start"].alias("start"), f["till"].alias("till"), f["label"].alias("label")))).alias("phrases"),
        F.when(F.size("found") > 0, _unexplained(F.col("found"))).otherwise(F.array()).alias("licenses"))
    levels = F.array(*[F.lit(CONFIDENCE[p]) for p in sorted(CONFIDENCE)])
    surest = F.array_max(F.transform("licenses", lambda k: F.get(levels, k["priority"] - 1)))
    return listed.select("*", F.coalesce(surest, F.lit(0.0)).alias("confidence"))
