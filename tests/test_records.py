"""Parsing of delimited salary lines and the keyed summary."""

from pyspark.sql import functions as F

from conftest import table_dir
from plover.functions.numbers import plain_decimal
from plover.operators import records
from plover.plans import salary

# Made-up upload lines for the test: a header, good lines, a fraction, junk and short lines.
LINES = ["k,v,t", "1,100,1", "1,201,2", "2,50,3", "2.5,70,4", "3,80,x", "1,2", ""]


def _lines(spark):
    return spark.createDataFrame(
        [(i, "f.csv", i, v) for i, v in enumerate(LINES)], "line_id bigint, source_file string, line_no int, value string"
    )


def test_integer_fields_trimmed_and_bounded(spark):
    # Made-up lines with padded, oversized and non-integer fields.
    df = spark.createDataFrame(
        [(1, " 7 ,+8,9\r"), (2, "99999999999999999999,1,1"), (3, "1e5,2,3"), (4, "-4,-5,-6")], "line_id bigint, value string"
    )
    got = {r["line_id"]: (r["years"], r["salary"], r["time"]) for r in records.parse_ints_or_zero(df).rows.collect()}
    assert got == {1: (7, 8, 9), 2: (0, 0, 0), 3: (0, 0, 0), 4: (-4, -5, -6)}


def test_split_fields_keeps_empty_fields(spark):
    df = spark.createDataFrame([(1, ",a,,"), (2, ""), (3, '"x,y"')], "line_id bigint, value string")
    got = {r["line_id"]: r["fields"] for r in records.split_fields(df).collect()}
    assert got == {1: ["", "a", "", ""], 2: [""], 3: ['"x', 'y"']}


def test_parse_doubles_strict(spark):
    rows = [(0, 0, "YearsExperience,Salary"), (1, 1, "1.5,100,1"), (2, 2, "NaN,1,1"), (3, 3, "2,inf,1"),
            (4, 4, " 3 , 1e5 ,x"), (5, 5, "4,5"), (6, 6, ".5,-7.,2")]
    df = spark.createDataFrame([(i, "f", n, v) for i, n, v in rows], "line_id bigint, source_file string, line_no int, value string")
    parsed = records.parse_doubles(df)
    got = {r["line_id"]: (r["years"], r["salary"]) for r in parsed.rows.collect()}
    assert got == {1: (1.5, 100.0), 4: (3.0, 100000.0), 6: (0.5, -7.0)}
    assert sorted(r["line_id"] for r in parsed.rejects.collect()) == [2, 3, 5]


def test_plain_decimal(spark):
    values = [150.5, 1.2345678e7, 1e-5, -2.5e-4, 0.0, 3.0, 1e21, -1.25e8]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(plain_decimal(F.col("x"))).collect()]
    assert got == ["150.5", "12345678.0", "0.00001", "-0.00025", "0.0", "3.0",
                   "1000000000000000000000.0", "-125000000.0"]


def test_parsing_jobs_quarantine_every_line_they_leave_out(spark, scratch):
    lines = spark.read.parquet(f"{table_dir('sf0.001')}/salary_lines.parquet")
    for job, read in ((salary.parse_ints_or_zero, lines), (salary.parse_doubles, lines.where("line_no != 0"))):
        out = scratch(job.__name__)
        rows = job(spark, table_dir("sf0.001"), output=out)
        rejects = spark.read.parquet(f"{out}/rejects")
        assert rejects.where("reason IS NULL").count() == 0 < rejects.count()
        kept = rows.select("line_id").unionByName(rejects.select("line_id"))
        assert sorted(r[0] for r in kept.collect()) == sorted(r[0] for r in read.select("line_id").collect())
