"""Tables, text folders and line numbering of uploaded files."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from plover.sinks import tables
from plover.sinks.merge import upsert_latest
from plover.sources.files import read_csv, read_lines
from plover.plans.storage import LABELLED_SCHEMA


def test_read_lines_numbers_lines_across_splits(spark, scratch):
    folder = scratch("files")
    os.makedirs(folder)
    lines = [f"line {i} " + "x" * (i % 50) for i in range(3000)]
    with open(f"{folder}/a.txt", "w", newline="") as f:
        f.write("".join(v + ("\r\n" if i % 2 else "\n") for i, v in enumerate(lines)))
    with open(f"{folder}/b.txt", "w") as f:
        f.write("head\n\nlast")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        rows = read_lines(spark, folder)
        assert rows.rdd.getNumPartitions() > 3
        got = {(os.path.basename(r["file_path"]), r["line_no"]): r["value"] for r in rows.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert all(got[("a.txt", i)] == v for i, v in enumerate(lines)) and len(got) == 3003
    assert [got[("b.txt", i)] for i in range(3)] == ["head", "", "last"]
    skipped = read_lines(spark, folder, skip_header=True).count()
    assert skipped == 3001


def test_read_csv_quotes_and_extra_fields(spark, scratch):
    folder = scratch("csv")
    os.makedirs(folder)
    with open(f"{folder}/p.csv", "w", newline="") as f:
        # A made-up upload with quoting, a line break in a field, a blank line and extra fields.
        f.write('id,tweet\n1,plain text\n2,"a, ""quoted"" text"\n3,"two\nlines"\n\nno id here\n4,a,b,c\n')
    # A made-up upload with CRLF line ends, a quoted CRLF, a blank CRLF line and a lone id.
    with open(f"{folder}/q.csv", "w", newline="") as f:
        f.write('id,tweet\r\n5,crlf text\r\n6,"kept\r\nbreak"\r\n\r\n7\r\n')
    rows = sorted((tuple(r) for r in read_csv(spark, folder).collect()), key=repr)
    assert rows == sorted([("1", "plain text"), ("2", 'a, "quoted" text'), ("3", "two\nlines"), ("no id here", None),
                           ("4", "a"), ("5", "crlf text"), ("6", "kept\r\nbreak"), ("7", None)], key=repr)


def test_append_overwrite_and_checked_insert(spark, scratch):
    rows = spark.createDataFrame([(1, 0, "a"), (2, 1, "b"), (3, None, "c")], "post_id bigint, label int, tweet string")
    name, where = tables.unique_table_name("t"), scratch("t")
    tables.append_table(rows, name, where)
    tables.append_table(rows, name, where)
    assert spark.table(name).count() == 6
    tables.overwrite_table(rows.where("label = 0"), name, where)
    assert [tuple(r) for r in spark.table(name).collect()] == [(1, 0, "a")]
    required = tables.unique_table_name("r")
    tables.ensure_table(spark, required, LABELLED_SCHEMA, scratch("r"))
    with pytest.raises(tables.SchemaViolation) as failure:
        tables.checked_insert(rows, required)
    assert failure.value.violations == 1 and spark.table(required).count() == 0
    assert tables.checked_insert(rows.where(F.col("label").isNotNull()), required) == 2


def test_upsert_independent_of_batch_order(spark, scratch):
    t = dt.datetime(2024, 1, 1)
    rows = [(1, t, "old", "en"), (1, t + dt.timedelta(hours=1), "new", None), (2, t, "b", "en"),
            (2, t, "b", None), (3, t, None, "en"), (3, t, "c", "en")]
    df = spark.createDataFrame(rows, "post_id bigint, ingested_at timestamp_ntz, text string, lang string")
    results = []
    for order in ([0, 1, 2], [2, 1, 0, 0]):
        name, where = tables.unique_table_name("u"), scratch("u")
        parts = [df.where(F.col("post_id") == k + 1) if k < 2 else df.where(F.col("post_id") == 3) for k in order]
        for part in parts:
            upsert_latest(part, name, f"{where}/t", "post_id", ["ingested_at", "text", "lang"], f"{where}/w", buckets=2)
        results.append(sorted(tuple(r) for r in spark.table(name).drop("_bucket").collect()))
    assert results[0] == results[1]
    assert [(r[0], r[2], r[3]) for r in results[0]] == [(1, "new", None), (2, "b", "en"), (3, "c", "en")]


def test_upsert_keeps_rows_when_buckets_change_or_the_table_is_made_anew(spark, scratch):
    where, name = scratch("merge"), tables.unique_table_name("merge")
    rows = lambda n, at: spark.createDataFrame([(i, at) for i in range(n)], "id int, at int")
    upsert_latest(rows(20, 1), name, f"{where}/t", "id", ["at"], f"{where}/w", buckets=2)
    upsert_latest(rows(20, 2), name, f"{where}/t", "id", ["at"], f"{where}/w", buckets=8)
    assert sorted((r.id, r["at"]) for r in spark.table(name).collect()) == [(i, 2) for i in range(20)]
    spark.sql(f"DROP TABLE {name}")
    upsert_latest(rows(3, 3), name, f"{where}/t", "id", ["at"], f"{where}/w", buckets=4)
    assert sorted((r.id, r["at"]) for r in spark.table(name).collect()) == [(i, 3 if i < 3 else 2) for i in range(20)]
