"""Group near-duplicate documents with HyperMinHash signatures and exact confirmation.

A document is the set of its word shingles. Its signature deals the shingles' hashes into buckets
and keeps, of each bucket's smallest, the count of leading zeros and a few bits behind them: two
bytes a bucket. Bands of registers propose pairs, the share of equal registers (corrected for
chance) rules out most wrong ones, and full shingle sets confirm the rest.

Texts with equal sets are one class from the start, so copies never meet one another. Shingles that
only one candidate has bound the similarity it can reach, which rules out most candidates without
any comparison. Classes that share a band first meet one pivot, the one with the fewest shingles of its own, which links most of
a large family. The classes that this leaves apart are compared in full, and each stops being
compared with a group once it has joined it.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plover.llm.components import connected_components
from plover.llm.rows import map_texts
from plover.llm.words import SPACED, find_words, hash_runs, hash_words, mix, run_starts
from plover.session import materialise, scratch_path

REGISTERS = 256
#: Share of pairs exactly at the similarity limit that may have no band in common.
BAND_LOSS = 1e-5
WIDEST_BAND = 8
MANTISSA_BITS = 10
#: Members of a bucket that one task compares in full with as many others.
BLOCK_MEMBERS = 4096
_PROBES = 16
_LENDER = np.uint64(0x2545F4914F6CDD1D)
#: Up to so many candidate ids travel to all tasks; more are joined by a shuffle.
BROADCAST_IDS = 1 << 20


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; fewer words than ``width`` are one shingle."""
    words = find_words(texts, SPACED, fold_case=True)
    hashes = hash_words(words)
    runs = np.zeros(len(hashes), np.uint64)
    found = hash_runs(hashes, width)
    runs[: len(found)] = found
    counts = np.diff(words.first)
    sets = []
    for first, count in zip(words.first.tolist(), counts.tolist(), strict=False):
        if count >= width:
            own = np.sort(runs[first : first + count - width + 1])
            sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        elif count:
            few = hash_runs(hashes[first : first + count], count)
            sets.append(mix(few + np.uint64(count)))
        else:
            sets.append(runs[:0])
    return sets


def hyper_minhash(sets: list[np.ndarray], registers: int = REGISTERS) -> np.ndarray:
    """One row of registers for each set. An empty bucket borrows a filled one's register, the same in
    every set, so small sets have full rows too; only an empty set's registers are 0."""
    bits = np.uint64(64 - registers.bit_length() + 1)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    hashes = np.concatenate([*sets, np.zeros(0, np.uint64)])
    bucket = owner * registers + (hashes >> bits).astype(np.int64)
    smallest = np.flatnonzero(np.diff(bucket, prepend=-1))  # sets are sorted, so a bucket's smallest comes first
    fraction, exponent = np.frexp((hashes[smallest] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.float64))
    zeros = int(bits) - exponent + 1
    table = np.zeros(len(sets) * registers, np.uint16)
    table[bucket[smallest]] = (zeros << MANTISSA_BITS) + (np.maximum(fraction - 0.5, 0) * 2 ** (MANTISSA_BITS + 1)).astype(np.int64)
    rows = table.reshape(len(sets), registers)
    full = rows.copy()
    row, place = np.nonzero((rows == 0) & rows.any(1)[:, None])
    probes = mix(np.arange(registers * _PROBES, dtype=np.uint64) + _LENDER).reshape(registers, _PROBES) % np.uint64(registers)
    for step in range(_PROBES + registers):
        if not len(row):
            break
        lender = probes[place, step].astype(np.int64) if step < _PROBES else (place + step - _PROBES + 1) % registers
        full[row, place] = rows[row, lender]
        left = full[row, place] == 0
        row, place = row[left], place[left]
    return full


def estimated_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jaccard similarity from pairs of register rows, less the equality expected by chance."""
    chance = 2.0 ** -MANTISSA_BITS / 3  # equal zeros (1/3 for geometric counts) and equal mantissas
    return ((a == b).mean(1) - chance) / (1 - chance)


def band_loss(percent: int, band: int) -> float:
    """Expected share of pairs at a similarity of ``percent`` that have no band of ``band`` registers in common."""
    return (1 - (percent / 100) ** band) ** (REGISTERS // band)


def band_width(percent: int) -> int:
    """The most registers a band can have with a loss of ``BAND_LOSS`` at most: 7 at 85 percent, 6 at 80, 3 at 60.

    Below 5 percent even single registers lose more.
    """
    return next((band for band in range(WIDEST_BAND, 1, -1) if band_loss(percent, band) <= BAND_LOSS), 1)


def band_keys(rows: np.ndarray, band: int) -> np.ndarray:
    """One key for each band of each row of registers; 0 for empty sets."""
    count = REGISTERS // band
    parts = rows[:, : count * band].reshape(len(rows), count, band).astype(np.uint64)
    keys = np.arange(count, dtype=np.uint64) << np.uint64(16)
    for i in range(band):
        keys = mix(keys + parts[:, :, i])
    return np.where(rows.any(1)[:, None], keys, np.uint64(0)).view(np.int64)


def _describe(width: int, band: int):
    def describe(texts: pa.Array) -> list[pa.Array]:
        sets = shingle_sets(texts, width)
        rows = hyper_minhash(sets)
        names = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
        bands = band_keys(rows, band)
        keys = pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * bands.shape[1]), pa.array(bands.ravel()))
        return [pa.array([len(s) for s in sets], pa.int64()), pa.array(names, pa.binary()),
                pa.array([r.tobytes() for r in rows], pa.binary()), keys]

    return describe


def _sets(width: int):
    def build(texts: pa.Array) -> list[pa.Array]:
        sets = shingle_sets(texts, width)
        bounds = np.cumsum([0, *map(len, sets)]).astype(np.int32)
        return [pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate([*sets, np.zeros(0, np.uint64)]).view(np.int64)))]

    return build


def _missing_links(percent: int):
    """Compares the components of one bucket in full; a few links join all that belong together."""

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        ids, label = group["id"].to_numpy(), pd.factorize(group["component"])[0]
        sizes = group["shingles"].map(len).to_numpy()
        codes, values = pd.factorize(np.concatenate(group["shingles"].to_numpy()))
        starts = np.cumsum(sizes) - sizes
        links, present = [], np.zeros(len(values), bool)
        for i in np.flatnonzero(label != np.bincount(label).argmax()):
            own = codes[starts[i] : starts[i] + sizes[i]]
            present[own] = True
            shared = np.add.reduceat(present[codes], starts, dtype=np.int64)
            present[own] = False
            near = 100 * shared >= percent * (sizes + sizes[i] - shared)
            while len(left := np.flatnonzero(near & (label != label[i]))):
                links.append((ids[i], ids[left[0]]))
                label[label == label[left[0]]] = label[i]
        return pd.DataFrame(links, columns=["a", "b"])

    return compare


def near_duplicate_classes(docs: DataFrame, percent: int = 85, shingle_words: int = 3, id_column: str = "doc_id",
                           text_column: str = "text") -> DataFrame:
    """``id``, ``n_shingles`` and ``component`` of every document row.

    Documents are linked when ``100 * intersection >= percent * union`` holds for their full shingle
    sets; ``component`` is the smallest id reachable over links. Words are runs without white space,
    A to Z lowered. Null, empty and blank texts have no shingles and no links. Rows that share an id
    count as one document. A null id is its own, null, component; other columns are ignored.

    Pairs are proposed by bands of registers as wide as ``percent`` allows: about one in 100,000 lone
    pairs right at the limit is missed, and fewer above it.
    """
    spark = docs.sparkSession
    width, band = shingle_words, band_width(percent)
    keyed = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    signed = materialise(
        map_texts(keyed, "text", ["id"], "n_shingles bigint, set_name binary, registers binary, bands array<bigint>",
                  lambda: _describe(width, band)).select("row.id", "n_shingles", "set_name", "registers", "bands"),
        scratch_path(spark, "signatures"))
    classes = signed.where("set_name IS NOT NULL AND id IS NOT NULL").groupBy("set_name").agg(F.min("id").alias("class"))
    members = materialise(signed.select("id", "set_name").join(classes, "set_name"), scratch_path(spark, "set-classes"))
    heads = signed.join(members.where("id = class").select("id", "set_name"), ["id", "set_name"]).dropDuplicates(["id", "set_name"])

    dealt = heads.select("id", F.explode(F.array_distinct("bands")).alias("key")).where("key != 0")
    crowded = dealt.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    buckets = materialise(dealt.join(crowded, "key").distinct(), scratch_path(spark, "buckets"))
    ids = materialise(buckets.select("id").distinct(), scratch_path(spark, "candidate-ids"))
    wanted = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    rows = materialise(
        map_texts(keyed.join(wanted, "id"), "text", ["id"], "shingles array<bigint>", lambda: _sets(width))
        .select("row.id", "shingles").where("size(shingles) > 0"), scratch_path(spark, "shingle-sets"))

    # A shingle that no other candidate has is in the union of any pair, and never shared.
    holders = rows.select("id", F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.count("*").alias("n"), F.min("id").alias("id"))
    own = holders.where("n = 1").groupBy("id").agg(F.count("*").alias("own"))
    sizes = rows.select("id", F.size("shingles").alias("n")).groupBy("id").agg(F.max("n").alias("n")).join(own, "id", "left").na.fill(0, ["own"])
    placed = materialise(buckets.join(sizes, "id"), scratch_path(spark, "sized-buckets"))
    smallest = placed.groupBy("key").agg(F.min("n").alias("least"))
    reach = F.col("n") - F.col("own")
    placed = placed.join(smallest, "key").where(100 * reach >= percent * (F.greatest("least", reach) + F.col("own"))).drop("least")
    crowded = placed.groupBy("key").agg(F.count("*").alias("members")).where("members > 1").select("key")
    buckets = materialise(placed.join(crowded, "key"), scratch_path(spark, "linkable"))
    registers = heads.join(buckets.select("id").distinct(), "id").select("id", "n_shingles", "registers")

    @F.pandas_udf("double")
    def likeness(a: pd.Series, b: pd.Series, size: pd.Series) -> pd.Series:
        left, right = (np.frombuffer(b"".join(x), np.uint16).reshape(-1, REGISTERS) for x in (a, b))
        value, limit = estimated_similarity(left, right), percent / 100
        spread = np.sqrt(limit * (1 - limit) / np.minimum(size, REGISTERS))
        return pd.Series(np.where(value >= limit - 6 * spread, value, -1.0))

    def likely(pairs: DataFrame) -> DataFrame:
        """The pairs of ids whose sizes and registers allow a link, with the estimate."""
        left = registers.select(F.col("id").alias("a"), F.col("n_shingles").alias("na"), F.col("registers").alias("ra"))
        right = registers.select(F.col("id").alias("b"), F.col("n_shingles").alias("nb"), F.col("registers").alias("rb"))
        sized = pairs.join(left, "a").join(right, "b").where(100 * F.least("na", "nb") >= percent * F.greatest("na", "nb"))
        return sized.select("a", "b", likeness("ra", "rb", F.least("na", "nb")).alias("estimate")).where("estimate >= 0")

    def confirmed(pairs: DataFrame) -> DataFrame:
        left = rows.select(F.col("id").alias("a"), F.col("shingles").alias("sa"))
        right = rows.select(F.col("id").alias("b"), F.col("shingles").alias("sb"))
        shared = F.size(F.array_intersect("sa", "sb")).cast("long")
        return pairs.select("a", "b").join(left, "a").join(right, "b").select(
            "a", "b", shared.alias("shared"), (F.size("sa") + F.size("sb") - shared).alias("either")
        ).where(100 * F.col("shared") >= percent * F.col("either")).select("a", "b")

    def apart(links: DataFrame | None) -> DataFrame:
        """Members of the buckets that still hold several components."""
        placed = buckets.withColumn("component", F.col("id"))
        if links is not None:
            joined = connected_components(links).withColumnRenamed("component", "c")
            placed = buckets.join(joined, "id", "left").withColumn("component", F.coalesce("c", "id")).drop("c")
        mixed = placed.groupBy("key").agg(
            F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("members"),
            F.min_by("id", F.struct("own", F.xxhash64("id"))).alias("pivot")).where("low < high")
        return placed.join(mixed.select("key", "members", "pivot"), "key")

    pairs = apart(None).where("id != pivot").select(F.col("id").alias("a"), F.col("pivot").alias("b")).distinct()
    found = confirmed(likely(pairs).groupBy("a").agg(F.max_by("b", "estimate").alias("b")))
    links = materialise(found, scratch_path(spark, "pivot-links"))
    blocks = F.ceil(F.col("members") / BLOCK_MEMBERS).cast("int")
    block = F.pmod(F.xxhash64("id"), blocks).cast("int")
    groups = apart(links).select("key", "id", "component", block.alias("block"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other")).join(rows, "id")
    rest = groups.groupBy("key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")).applyInPandas(
        _missing_links(percent), rows.select(F.col("id").alias("a"), F.col("id").alias("b")).schema)
    links = materialise(links.unionByName(rest.distinct()), scratch_path(spark, "links"))
    merged = connected_components(links).withColumnRenamed("id", "class")
    own = members.join(merged, "class", "left").groupBy("id").agg(F.min(F.coalesce("component", "class")).alias("component"))
    return signed.select("id", "n_shingles").join(own, "id", "left").select(
        "id", "n_shingles", F.coalesce("component", "id").alias("component"))


def drop_near_duplicates(docs: DataFrame, percent: int = 80, shingle_words: int = 5, id_column: str = "doc_id",
                         text_column: str = "text") -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id; all others as they are."""
    found = near_duplicate_classes(docs, percent, shingle_words, id_column, text_column)
    dropped = found.where("id != component").select(F.col("id").alias("_dropped_id")).distinct()
    return docs.join(dropped, docs[id_column] == F.col("_dropped_id"), "left_anti")
