"""Each job against its SQL statement, run by DuckDB over the same input tables.

The table folders come from TEST_DATA_DIR; the smallest scale and the folder of odd rows
(nulls, repeats, repeated keys) are used.
"""

import glob
import math
import os

import duckdb
import pytest

from conftest import table_dir
from plover.plans import markets, messages, posts, salary, sentiment, storage
from plover.streaming import deletions
from plover.streaming import jobs as streams

MODULES = (markets, salary, posts, sentiment, messages, storage, streams, deletions)


def _cases():
    """Every public NAME_SQL constant that sits beside a job called name."""
    cases = {}
    for module in MODULES:
        for attribute in dir(module):
            if attribute.endswith("_SQL") and not attribute.startswith("_"):
                job = getattr(module, attribute[: -len("_SQL")].lower(), None)
                if callable(job):
                    cases[job.__name__] = (job, getattr(module, attribute))
    return cases


CASES = _cases()


def test_every_statement_has_its_job():
    assert len(CASES) >= 60


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else float(f"{value:.9g}")
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    return value


def _duckdb(folder):
    con = duckdb.connect()
    for path in glob.glob(f"{folder}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM '{path}'")
    return con


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, scale):
    folder = table_dir(scale)
    job, sql = CASES[name]
    got = sorted((tuple(_norm(v) for v in r) for r in job(spark, folder).collect()), key=repr)
    expected = sorted((tuple(_norm(v) for v in r) for r in _duckdb(folder).execute(sql).fetchall()), key=repr)
    assert got == expected
