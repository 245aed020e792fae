"""Uploaded files as they come in: each file is scored once, however often it is offered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.operators import records, regression
from plover.plans.salary import load_linear_model
from plover.sinks.runs import RunTable

SCORED = "source_file string, line_id bigint, years bigint, salary bigint, predicted_salary double"
QUARANTINE = "source_file string, line_id bigint, value string, reason string"


def scored_uploads(spark: SparkSession, table: str, location: str) -> RunTable:
    """The lasting table of scored salary lines, with its quarantine and ledger of finished files."""
    return RunTable(spark, table, location, {"scored": SCORED, "quarantine": QUARANTINE}, "source_file")


def score_uploads(lines: DataFrame, model_path: str, target: RunTable) -> bool:
    """Score the offered files that no earlier run finished and append them to ``target``.

    ``lines`` holds whole files (source_file, line_id, value). Lines of three fields are scored with the
    stored model, which isn't fitted again; others go to the quarantine. Returns whether there was a new file.
    """
    slope, intercept = load_linear_model(lines.sparkSession, model_path)
    new, run = target.unfinished(lines), target.begin()
    parsed = records.parse_ints_or_zero(new, keep=("source_file", "line_id"))
    scored = target.write(run, "scored", regression.score_with_constants(parsed.rows, "years", slope, intercept, "predicted_salary"))
    rejected = target.write(run, "quarantine", parsed.rejects)
    return target.commit(run, scored.select("source_file").union(rejected.select("source_file")))


def upload_report(target: RunTable) -> DataFrame:
    """Scored and quarantined lines of every finished file, and its mean predicted salary."""
    spark = target.spark
    scored = spark.table(target.table_name("scored")).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("scored"), F.avg("predicted_salary").alias("mean_predicted_salary"))
    rejected = spark.table(target.table_name("quarantine")).groupBy("source_file").agg(F.count(F.lit(1)).alias("quarantined"))
    return scored.join(rejected, "source_file", "full_outer").select(
        "source_file", F.coalesce("scored", F.lit(0)).alias("scored"), F.coalesce("quarantined", F.lit(0)).alias("quarantined"), "mean_predicted_salary")
