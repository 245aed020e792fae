"""Least squares per group, scoring, and the seeded split."""

import math

from pyspark.sql import functions as F

from plover.functions.split import is_held_out, split_hash
from plover.operators import regression

POINTS = [("ordinary", 1.0, 3.0), ("ordinary", 2.0, 5.0), ("ordinary", 3.0, 7.0), ("ordinary", 4.0, 10.0),
          ("constant", 3.0, 4.0), ("constant", 3.0, 6.0), ("one", 2.0, 7.0)]


def test_fit_by_group_fixture(spark):
    df = spark.createDataFrame(POINTS, "g string, x double, y double")
    models = regression.fit_ols_by_group(df, "g", "x", "y")
    got = {r["g"]: (round(r["slope"], 9), round(r["intercept"], 9), r["n"]) for r in models.collect()}
    assert got == {"ordinary": (2.3, 0.5, 4), "constant": (0.0, 5.0, 2), "one": (0.0, 7.0, 1)}
    at5 = spark.createDataFrame([(g, 5.0) for g in got], "g string, x double")
    preds = {r["g"]: round(r["predicted"], 9) for r in regression.score_by_group(at5, models, "g", "x").collect()}
    assert preds == {"ordinary": 12.0, "constant": 5.0, "one": 7.0}


def test_fit_ols_empty_and_residuals(spark):
    empty = spark.createDataFrame([], "x double, y double")
    row = regression.fit_ols(empty, "x", "y").first()
    assert (row["slope"], row["intercept"], row["n"]) == (None, None, 0)
    df = spark.createDataFrame([(float(i), 3.0 * i + (i % 3)) for i in range(50)], "x double, y double")
    slope, intercept = regression.model_constants(regression.fit_ols(df, "x", "y"))
    residual = df.agg(F.sum(F.col("y") - (F.lit(intercept) + F.lit(slope) * F.col("x")))).first()[0]
    assert abs(residual) < 1e-9


def test_split_is_stable_and_complete(spark):
    ids = spark.range(0, 2000).withColumnRenamed("id", "post_id")
    a = {r[0]: r[1] for r in ids.select("post_id", is_held_out(F.col("post_id"), 0.25)).collect()}
    b = {r[0]: r[1] for r in ids.repartition(7).select("post_id", is_held_out(F.col("post_id"), 0.25)).collect()}
    assert a == b and len(a) == 2000
    share = sum(a.values()) / len(a)
    assert 0.2 < share < 0.3


def test_split_hash_known_value(spark):
    import hashlib

    expected = int(hashlib.md5(b"0:100000001").hexdigest()[:8], 16)
    got = spark.range(1).select(split_hash(F.lit(100000001)).alias("h")).first()["h"]
    assert got == expected


def test_exact_holdout_count_is_decimal_exact(spark):
    df = spark.createDataFrame([("m", f"2024-01-01 00:{i:02d}:00") for i in range(15)], "g string, k string")
    held = regression.exact_holdout(df, "g", "k", 0.2).where("held_out").count()
    assert held == math.ceil(15 * 2 / 10) == 3
