"""Corpus jobs of (spark, tables_dir): each runs one operator over whole stored tables.

Where a result would be large texts or spans, a job returns digests of them, so runs can be compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.llm.boilerplate import drop_boilerplate, page_text
from plover.llm.decontamination import find_passages, is_contaminated
from plover.llm.disclosure import KINDS, find_disclosures
from plover.llm.fill_in_middle import fill_in_middle, restore_texts
from plover.llm.licenses import find_licenses
from plover.llm.near_duplicates import near_duplicate_classes
from plover.llm.neighbours import nearest_neighbours
from plover.llm.packing import pack
from plover.llm.repeated_passages import remove_repeated_passages
from plover.llm.tokens import tokenizer_text
from plover.llm.toxicity import fit_toxicity, score_toxicity
from plover.session import materialise, scratch_path
from plover.sources.tables import read_table


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 4096 tokens."""
    pieces = pack(read_table(spark, tables_dir, "documents"), tokenizer_text("word_bpe_49k.json"), end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that repeat a benchmark passage, and which items they come from."""
    found = find_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), ["doc_id"])
    items = F.array_sort(F.array_distinct(F.filter(F.transform("matches", lambda m: m["item_id"]), lambda i: i.isNotNull())))
    return found.select(
        "row.doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), is_contaminated().alias("contaminated"),
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of each document, and whether it is the one to keep."""
    found = near_duplicate_classes(read_table(spark, tables_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"),
                        (F.col("id") == F.col("component")).alias("kept"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words each document keeps once passages of earlier documents are cut, and their digest."""
    cut = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return cut.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def pages_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text of every web page without the lines that much of its host repeats."""
    pages = read_table(spark, tables_dir, "pages").select(
        "page_id", F.lower(F.try_parse_url("url", F.lit("HOST"))).alias("host"), page_text(F.col("html")).alias("text")
    ).withColumn("n_lines", F.size(F.split("text", "\n")).cast("long"))
    # Stored once: lines are counted and then filtered, and parsing the pages costs most.
    kept = drop_boilerplate(materialise(pages, scratch_path(spark, "page-text")), "host")
    left = F.when(F.col("text") == "", 0).otherwise(F.size(F.split("text", "\n"))).cast("long")
    return kept.select("page_id", "host", "n_lines", (F.col("n_lines") - left).alias("n_removed"), "text")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in each document, and of terms that disclose it."""
    found = find_disclosures(read_table(spark, tables_dir, "documents"))

    def listed(spans):
        names = F.array(*map(F.lit, KINDS))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    return found.select(F.col("id").alias("doc_id"), *map(count, KINDS[:4]), F.sha2(listed(F.filter("spans", lambda s: s["kind"] < 4)), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))


def is_held_out(doc_id):
    """Whether a document is kept from learning: a fifth of all, by a checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of each document, from labels outside the held-out fifth."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_toxicity(docs, read_table(spark, tables_dir, "labels"), learn=~is_held_out(F.col("id")))
    scored = score_toxicity(docs, model, ["doc_id"])
    return scored.select("row.doc_id", F.coalesce(is_held_out(F.col("row.doc_id")), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, by cosine."""
    found = nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def fill_in_middle_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, with digests of the example and of the text read back from it."""
    examples = fill_in_middle(read_table(spark, tables_dir, "documents"), ["doc_id"])
    back = restore_texts(examples, ["row.doc_id", "n_lines", "form", "prefix_chars", "middle_chars", "output_sha256"])
    return back.select("row.doc_id", F.col("row.n_lines").alias("n"), "row.form", "row.prefix_chars", "row.middle_chars", "row.output_sha256",
                       F.col("text_sha256").alias("restored_sha256"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that each document names, and where the phrases that are always reported stand."""
    found = find_licenses(read_table(spark, tables_dir, "documents"), ["doc_id"])
    places = F.col("phrases")

    def listed(labels):
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    always = F.transform(places, lambda p: p["label"])
    return found.select(
        "row.doc_id", "n_words", F.size(places).cast("long").alias("n_base"),
        F.array_min(F.transform(places, lambda p: p["start"])).cast("long").alias("first_word"),
        F.array_max(F.transform(places, lambda p: p["start"])).cast("long").alias("last_word"),
        listed(always).alias("base_labels"), listed(F.concat(always, F.transform("licenses", lambda k: k["label"]))).alias("labels"),
        F.col("confidence").alias("score"))
