"""CSV records equal Python's csv module wherever the files are cut into blocks."""

import collections
import csv
import io
import os
import random

import pytest

from plover.operators.profiles import profile_columns
from plover.sources.csv_records import csv_records
from plover.sources.files import read_csv


def _files():
    """Made-up files: quotes in and around fields, breaks within quotes, CRLF, empty fields and lines."""
    rng = random.Random(1)

    def cell():
        kind = rng.random()
        if kind < 0.4:
            return rng.choice(["", "a", " b", "é", 'x"y', 'x"y"'])
        return '"' + "".join(rng.choice(["a", ",", "\n", "\r\n", '""', " "]) for _ in range(rng.randint(0, 8))) + '"' + rng.choice(["", "", "z"])

    made = {f"f{i}": "".join(",".join(cell() for _ in range(rng.randint(1, 3))) + rng.choice(["\n", "\r\n"]) for _ in range(60)) for i in range(4)}
    return made | {"empty": '\n\r\nid,tweet\n1,\n2\n3,""\n,\n', "long": 'h\n"' + "line\n" * 500 + '"\nlast\n'}


@pytest.mark.parametrize("block", [7, 100, 1 << 20])
def test_records_equal_python_csv_at_every_block_size(spark, scratch, block):
    folder, files = scratch("csv").removeprefix("file:"), _files()
    os.makedirs(folder)
    expected = collections.Counter()
    for name, text in files.items():
        with open(f"{folder}/{name}", "w", newline="") as file:
            file.write(text)
        expected.update((name, i == 0, tuple(r)) for i, r in enumerate(r for r in csv.reader(io.StringIO(text, newline="")) if r))
    settings = {"spark.sql.files.maxPartitionBytes": str(block), "spark.sql.files.openCostInBytes": "1"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        records = csv_records(spark, folder)
        assert collections.Counter((r[0].rsplit("/", 1)[1], r[1], tuple(r[2])) for r in records.collect()) == expected
        posts = read_csv(spark, f"{folder}/empty").collect()
        assert sorted(map(tuple, posts), key=repr) == sorted([("1", ""), ("2", None), ("3", ""), ("", "")], key=repr)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_profile_of_each_column(spark, scratch):
    folder = scratch("csv").removeprefix("file:")
    os.makedirs(folder)
    with open(f"{folder}/a.csv", "w") as file:
        file.write("n,n,d,t,e\n1, 2 ,1.5,x,NaN\n+3,99999999999999999999,2,4\nn/a,5,1e3,,null,more\n")
    got = [tuple(r)[1:] for r in profile_columns(csv_records(spark, folder)).orderBy("position").collect()]
    assert got == [(0, "n", "integer", 3, 1), (1, "n", "double", 3, 0), (2, "d", "double", 3, 0), (3, "t", "text", 3, 1), (4, "e", "empty", 3, 3)]
