"""Results do not depend on the session time zone, even across a daylight-saving gap."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import table_dir
from plover.functions.messages import post_time
from plover.functions.times import floor_to_hour, floor_to_minute, parse_wall_time
from plover.plans import posts
from plover.streaming import jobs


@pytest.fixture
def new_york(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", old)


def test_wall_times_in_a_skipped_hour(new_york):
    df = new_york.createDataFrame([("Sun Mar 10 02:30:25 +0000 2024", "2024-03-10 02:30:25")], "a string, b string")
    row = df.select(post_time(F.col("a")).alias("p"), parse_wall_time(F.col("b")).alias("w")).select(
        "p", "w", floor_to_hour(F.col("w")).alias("h"), floor_to_minute(F.col("w")).alias("m")).first()
    assert row["p"] == row["w"] == dt.datetime(2024, 3, 10, 2, 30, 25)
    assert row["h"] == dt.datetime(2024, 3, 10, 2) and row["m"] == dt.datetime(2024, 3, 10, 2, 30)


def test_offsets_are_applied(spark):
    df = spark.createDataFrame([("Mon Jan 01 00:10:00 +0130 2024",), ("Mon Jan 01 23:50:00 -0030 2024",), ("bad",)], "a string")
    got = [r[0] for r in df.select(post_time(F.col("a"))).collect()]
    assert got == [dt.datetime(2023, 12, 31, 22, 40), dt.datetime(2024, 1, 2, 0, 20), None]


def test_jobs_agree_across_zones(spark, new_york):
    folder = table_dir("sf0.001")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    utc = sorted(tuple(r) for r in posts.search_posts(spark, folder).collect())
    counts_utc = sorted(tuple(r) for r in jobs.stream_post_counts_per_minute(spark, folder).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    assert sorted(tuple(r) for r in posts.search_posts(spark, folder).collect()) == utc
    assert sorted(tuple(r) for r in jobs.stream_post_counts_per_minute(spark, folder).collect()) == counts_utc
