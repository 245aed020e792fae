"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes (spark, docs, tables_dir) and works on all that its predecessor kept. ``run`` writes
every stage's result to the shared folder and reads it back, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.llm.boilerplate import drop_boilerplate
from plover.llm.decontamination import drop_contaminated
from plover.llm.near_duplicates import drop_near_duplicates
from plover.llm.packing import pack
from plover.llm.tokens import tokenizer_text
from plover.llm.toxicity import drop_toxic, fit_toxicity
from plover.session import materialise, scratch_path
from plover.sources.tables import read_table

#: Text sent to a Python worker at once. Small batches keep executors small.
BATCH_SETTING, BATCH = "spark.sql.execution.arrow.maxBytesPerBatch", "2m"


def _send_small_batches(spark: SparkSession) -> None:
    spark.conf.set(BATCH_SETTING, BATCH)


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a classifier learnt from the labels doesn't call toxic."""
    _send_small_batches(spark)
    return drop_toxic(docs, fit_toxicity(docs, read_table(spark, tables_dir, "labels")))


def remove_common_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the lines that much of their source repeats."""
    return drop_boilerplate(docs, "source").withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    _send_small_batches(spark)
    return drop_near_duplicates(docs)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that don't repeat benchmark items."""
    _send_small_batches(spark)
    return drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token pieces of the remaining documents, placed in training sequences."""
    _send_small_batches(spark)
    return pack(docs, tokenizer_text("word_bpe_49k.json"), end_id=2)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_common_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the packed pieces."""
    docs, before = read_table(spark, tables_dir, "documents"), spark.conf.get(BATCH_SETTING)
    try:
        for name, stage in STAGES:
            docs = materialise(stage(spark, docs, tables_dir), scratch_path(spark, f"stage-{name}"))
    finally:
        spark.conf.set(BATCH_SETTING, before)
    return docs
