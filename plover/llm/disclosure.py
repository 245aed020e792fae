"""Find personal data in texts, and the words that would reveal whom removed data belonged to.

Addresses, card and phone numbers follow fixed patterns. What stays can still give a person away: a
name that only ever stands near one e-mail address. So the corpus is asked how much a nearby term tells
about a protected entity. An entity found in few texts carries much information, log(texts / texts with
it); seeing the term yields the pointwise mutual information of both. A term that yields more than the
disclosure threshold's share of the entity's information is marked too, and can be generalised or removed.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plover.llm.rows import map_texts
from plover.llm.words import ALPHANUMERIC, Words, find_words, hash_runs, hash_words, mix, run_starts
from plover.session import materialise, scratch_path

KINDS = ("email", "ip", "card", "phone", "term")
NEAR_WORDS = 25
#: Terms that travel with one pass over the corpus.
BLOCK_TERMS = 1 << 20
_SPANS = "array<struct<start:int,kind:int,end:int>>"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
# Digit runs are taken whole (possessive), which keeps long runs of digits linear.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def personal_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all personal data in code points, sorted; kinds may overlap."""
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and (text[start - 1] in "._%+-" or text[start - 1].isascii() and text[start - 1].isalnum()):
            start -= 1
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            found.append((start, 0, match.end()))
        last = match.end() if match else at + 1
        at = text.find("@", last)
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= sum(map(str.isdigit, m[0])) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def _spans_array(spans: list[list[tuple[int, int, int]]]) -> pa.Array:
    flat = np.array([s for row in spans for s in row], np.int32).reshape(-1, 3)
    values = pa.StructArray.from_arrays([pa.array(flat[:, i]) for i in range(3)], ["start", "kind", "end"])
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, spans)]).astype(np.int32)), values)


def _list_array(sizes: list[int] | np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), values)


def text_sources(words: Words, hashes: np.ndarray) -> pa.Array:
    """A key for each text that near copies mostly share: its smallest five-word hash; null without words.

    Texts of fewer words go by their smallest word hash.
    """
    runs, inside = hash_runs(hashes, 5), run_starts(words, 5)
    sizes = np.diff(words.first)
    values = hashes.copy()
    long = np.repeat(sizes >= 5, sizes)
    values[long] = np.iinfo(np.uint64).max
    values[: len(runs)][inside[: len(runs)]] = runs[inside[: len(runs)]]
    keys = np.zeros(len(sizes), np.int64)
    if len(hashes):
        keys[sizes > 0] = mix(np.minimum.reduceat(values, words.first[:-1][sizes > 0])).view(np.int64)
    return pa.array(keys, mask=sizes == 0)


def _observe(texts: pa.Array) -> list[pa.Array]:
    """Each text's source key, and (entity, term) for every distinct word within 25 words of an entity.

    Each entity also comes once with a null term, so its texts can be counted.
    """
    words = find_words(texts, ALPHANUMERIC, fold_case=True)
    hashes = hash_words(words)
    characters = np.append(np.flatnonzero((words.data & 0xC0) != 0x80), len(words.data))
    near, sizes, before = [], [], 0
    for row, text in enumerate(texts.fill_null("").to_pylist()):
        spans = personal_spans(text)
        entities = hash_words(find_words(pa.array([f"{kind}{text[a:b]}".replace(" ", "") for a, kind, b in spans], pa.string()), np.ones(256, bool)))
        pairs = set()
        for (start, _, end), entity in zip(spans, entities.view(np.int64).tolist(), strict=True):
            left = np.searchsorted(words.ends, characters[before + start], "right")
            right = np.searchsorted(words.starts, characters[before + end])
            around = [*hashes[max(left - NEAR_WORDS, words.first[row]) : left], *hashes[right : min(right + NEAR_WORDS, words.first[row + 1])]]
            pairs.add((entity, None))
            pairs.update((entity, int(t)) for t in np.array(around, np.uint64).view(np.int64))
        before += len(text)
        near += pairs
        sizes.append(len(pairs))
    values = pa.StructArray.from_arrays([pa.array([p[i] for p in near], pa.int64()) for i in range(2)], ["entity", "term"])
    return [text_sources(words, hashes), _list_array(sizes, values)]


def _count_terms(terms: np.ndarray) -> Callable[[], Callable]:
    """Per text: its source key, and which of the (sorted) terms it holds."""
    def find(texts: pa.Array) -> list[pa.Array]:
        words = find_words(texts, ALPHANUMERIC, fold_case=True)
        hashes = hash_words(words)
        place = np.minimum(np.searchsorted(terms, hashes.view(np.int64)), len(terms) - 1)
        hit = np.flatnonzero(terms[place] == hashes.view(np.int64))
        held = np.unique(np.stack([words.text_of_word()[hit], place[hit]]), axis=1)
        return [text_sources(words, hashes), _list_array(np.bincount(held[0], minlength=len(texts)), pa.array(terms[held[1]]))]

    return lambda: find


def _mark_terms(terms: np.ndarray) -> Callable[[], Callable]:
    """Per text: the spans of every occurrence of the (sorted) terms."""
    def find(texts: pa.Array) -> list[pa.Array]:
        words = find_words(texts, ALPHANUMERIC, fold_case=True)
        hashes = hash_words(words).view(np.int64)
        hit = np.flatnonzero(terms[np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)] == hashes)
        sizes = np.diff(np.searchsorted(hit, words.first))
        # Byte positions to code points: count the bytes that begin a character.
        points = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
        lengths = np.array([len(t) for t in texts.fill_null("").to_pylist()], np.int64)
        base = np.repeat(np.cumsum(lengths) - lengths, sizes)
        spans = [points[words.starts[hit]] - base, np.full(len(hit), KINDS.index("term")), points[words.ends[hit]] - base]
        return [_list_array(sizes, pa.StructArray.from_arrays([pa.array(s.astype(np.int32)) for s in spans], ["start", "kind", "end"]))]

    return lambda: find


def _blocks(terms: DataFrame) -> Iterator[np.ndarray]:
    """The terms in sorted blocks of about ``BLOCK_TERMS``."""
    blocks = -(-terms.count() // BLOCK_TERMS)
    for block in range(blocks):
        part = terms.where(F.pmod(F.xxhash64("term"), F.lit(blocks)) == block)
        values = np.sort(np.array([r[0] for r in part.select("term").collect()], np.int64))
        if len(values):
            yield values


def revealing_terms(texts: DataFrame, threshold: float, least_texts: int) -> DataFrame:
    """Hashes of the terms that disclose an entity in the column ``text``: see ``find_disclosures``."""
    spark = texts.sparkSession
    seen = materialise(map_texts(texts, "text", [], "source long, near array<struct<entity:bigint,term:bigint>>", lambda: _observe).select("source", "near"),
                       scratch_path(spark, "near-entities"))
    total = seen.select("source").distinct().count()
    together = seen.select("source", F.inline("near")).distinct().groupBy("entity", "term").agg(F.count("*").alias("together"))
    together = materialise(together.where((F.col("together") >= least_texts) | F.col("term").isNull()), scratch_path(spark, "entity-terms"))
    pairs = together.where("term IS NOT NULL").join(together.where("term IS NULL").select("entity", F.col("together").alias("texts")), "entity")
    held = None
    for block in _blocks(pairs.select("term").distinct()):
        # Sketches of the sources are merged where the texts are read, so little is shuffled.
        found = map_texts(texts, "text", [], "source long, terms array<bigint>", _count_terms(block))
        part = found.select("source", F.explode("terms").alias("term")).groupBy("term").agg(F.approx_count_distinct("source", 0.03).alias("held"))
        held = part if held is None else held.unionByName(part)
    if held is None:
        return pairs.select("term")
    information = F.log(F.lit(float(total)) / F.col("texts"))
    gained = information + F.log(F.col("together") / F.greatest("held", "together"))
    return materialise(pairs.join(held, "term").where((information > 0) & (gained >= threshold * information)).select("term").distinct(),
                       scratch_path(spark, "revealing-terms"))


def _with_spans(docs: DataFrame, keep: list[str], text_column: str, threshold: float, least_texts: int) -> DataFrame:
    """``row`` (a struct of the ``keep`` columns and the text) and ``spans``."""
    source = docs.select(F.struct(*[docs[c].alias(c) for c in keep]).alias("row"), docs[text_column].alias("text"))
    terms = revealing_terms(source.select("text"), threshold, least_texts)
    found = map_texts(source, "text", ["row", "text"], f"spans {_SPANS}", lambda: lambda t: [_spans_array([personal_spans(x) for x in t.fill_null("").to_pylist()])])
    for block in _blocks(terms):
        found = map_texts(found.select("row.row", "row.text", "spans"), "text", ["row", "text", "spans"], f"marked {_SPANS}", _mark_terms(block)).select(
            "row", F.array_sort(F.concat("row.spans", "marked")).alias("spans"))
    return found


def find_disclosures(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", threshold: float = 0.9, least_texts: int = 2) -> DataFrame:
    """``id`` and ``spans`` (start, kind, end in code points, sorted) of every row.

    ``kind`` is a position in ``KINDS``. A term is marked wherever it stands if it yields at least
    ``threshold`` of the information about some entity. It must stand within 25 words of that entity in
    ``least_texts`` texts, as one text can't tell a name from a rare word. Copies and most near copies of a
    text count as one. Null texts count as empty. Rows are judged one by one, so repeated or null ids and
    further columns do no harm, and an empty table gives an empty result.
    """
    found = _with_spans(docs, [id_column], text_column, threshold, least_texts)
    return found.select(F.col("row.row")[id_column].alias("id"), "spans")


def sanitise(docs: DataFrame, text_column: str = "text", threshold: float = 0.9, least_texts: int = 2) -> DataFrame:
    """The same rows and columns, with personal data generalised to its kind and revealing terms removed.

    Null texts stay null. See ``find_disclosures`` for what is found.
    """
    @F.pandas_udf("string")
    def cleaned(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else redact(t, [(s["start"], s["kind"], s["end"]) for s in found]) for t, found in zip(texts, spans, strict=True)])

    found = _with_spans(docs, docs.columns, text_column, threshold, least_texts)
    return found.select(*[(cleaned("row.text", "spans") if c == text_column else F.col("row.row")[c]).alias(c) for c in docs.columns])


def redact(text: str, spans: list[tuple[int, int, int]]) -> str:
    """The text with terms removed and other spans replaced by their kind; overlapping spans become one, named by the first."""
    parts, at = [], 0
    for start, kind, end in sorted(spans):
        if start >= at:
            parts += [text[at:start], "" if KINDS[kind] == "term" else f"<{KINDS[kind]}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])
