"""Runs that append to one lasting table: each file once, also when a run dies."""

import pytest

from plover.plans.uploads import score_uploads, scored_uploads, upload_report
from plover.sinks.runs import RunTable
from plover.sinks.tables import unique_table_name

# Made-up upload lines.
LINES = [("a", 1, "1,100,1"), ("a", 2, "x,y,z"), ("a", 3, "broken"), ("b", 4, "2,5,1"), ("b", 4, "2,5,1"), ("c", 5, ""), ("d", 6, "3,1,1")]


@pytest.fixture
def offered(spark, scratch):
    spark.createDataFrame([(10.0, 5.0, 3)], "slope double, intercept double, n long").write.parquet(model := f"{scratch('model')}")
    lines = spark.createDataFrame(LINES, "source_file string, line_id long, value string")
    return (lambda *files: lines.where(lines.source_file.isin(*files))), model, (unique_table_name("uploads"), scratch("uploads"))


def _report(target):
    return sorted(map(tuple, upload_report(target).collect()))


WHOLE = [("a", 2, 1, 10.0), ("b", 2, 0, 25.0), ("c", 0, 1, None), ("d", 1, 0, 35.0)]


def test_each_file_is_scored_once_however_it_is_offered(spark, offered):
    files, model, place = offered
    target = scored_uploads(spark, *place)
    assert score_uploads(files("a", "c"), model, target) and score_uploads(files("a", "b"), model, target)
    assert score_uploads(files("a", "b", "c", "d"), model, target) and _report(target) == WHOLE
    assert not score_uploads(files("a", "b", "c", "d"), model, target)
    assert _report(target) == WHOLE and len(target.runs()) == 3


@pytest.mark.parametrize("step", ["write", "commit", "attach"])
def test_a_run_that_dies_is_repeated_without_loss_or_double_rows(spark, offered, monkeypatch, step):
    files, model, place = offered
    target = scored_uploads(spark, *place)
    score_uploads(files("a"), model, target)
    real = getattr(RunTable, step)

    def dies(self, *args):
        if step == "write" and args[1] == "scored":
            return real(self, *args)
        raise RuntimeError("killed")

    with monkeypatch.context() as broken:
        broken.setattr(RunTable, step, dies)
        with pytest.raises(RuntimeError):
            score_uploads(files("b", "c", "d"), model, target)
    again = scored_uploads(spark.newSession(), place[0], place[1])
    score_uploads(files("a", "b", "c", "d"), model, again)
    assert _report(again) == WHOLE


def test_a_table_outlives_its_catalog_entry(spark, offered):
    files, model, place = offered
    score_uploads(files("a", "b", "c", "d"), model, scored_uploads(spark, *place))
    assert _report(scored_uploads(spark, unique_table_name("uploads"), place[1])) == WHOLE
