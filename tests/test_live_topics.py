"""Deletion notices in every order, and two chained streams that pass each message on once."""

import datetime as dt
import itertools
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from conftest import table_dir
from plover.sources import topics
from plover.streaming import jobs
from plover.streaming.deletions import ErasablePosts, honour_deletions

ENVELOPE = pa.schema([("message_id", pa.string()), ("publish_ts", pa.timestamp("us")), ("payload", pa.binary())])
START = dt.datetime(2024, 1, 1)


def _land(folder, part, messages):
    """Land (message id, payload) pairs as one more file of the post topic, by time of arrival."""
    os.makedirs(folder, exist_ok=True)
    rows = [{"message_id": m, "publish_ts": START + dt.timedelta(minutes=part), "payload": p} for m, p in messages]
    pq.write_table(pa.Table.from_pylist(rows, ENVELOPE), f"{folder}/post_messages-{part}.parquet")
    os.utime(f"{folder}/post_messages-{part}.parquet", (part + 1, part + 1))


def _post(i, text, lang="en"):
    """A made-up post message."""
    return json.dumps({"id": i, "text": text, "lang": lang, "user": {"id": 70 + i}}).encode()


def _notice(i):
    return json.dumps({"delete": {"status": {"id": i}}}).encode()


def _stored_text(folder):
    """All text columns of the Parquet files under a folder, whoever reads them."""
    found = set()
    for place, _, names in os.walk(folder):
        for name in names:
            if name.endswith(".parquet"):
                table = pq.ParquetFile(f"{place}/{name}").read()
                found |= {t for c in table.column_names if c == "text" for t in table[c].to_pylist()}
    return found


@pytest.mark.parametrize("order", list(itertools.permutations(range(3))))
def test_every_order_of_post_notice_and_copy_erases_the_post(spark, scratch, order):
    folder, out = scratch("topic"), scratch("out")
    other = ("m9", _post(9, "stays"))
    events = [[("m1", _post(1, "secret")), other], [("n1", _notice(1)), ("n2", _notice(2)), ("bad", b"{")], [("m1", _post(1, "secret"))]]
    for part, event in enumerate(order):
        _land(folder, part, events[event])
    found = honour_deletions(spark, folder, out, max_files_per_batch=1)
    want = [(1, True, None, None), (2, True, None, None), (9, False, 79, "stays")]
    assert sorted(map(tuple, found.collect())) == want
    assert "secret" not in _stored_text(f"{out}/posts") and "stays" in _stored_text(f"{out}/posts")
    _land(folder, 3, [("m1", _post(1, "secret")), other, ("n1", _notice(1))])
    assert sorted(map(tuple, honour_deletions(spark, folder, out).collect())) == want
    assert "secret" not in _stored_text(f"{out}/posts")


def test_a_deletion_that_dies_halfway_is_finished_without_loss(spark, scratch, monkeypatch):
    store, columns = ErasablePosts(spark, scratch("posts"), buckets=1), "post_id long, user_id long, text string, publish_ts timestamp_ntz, message_id string"
    posts = spark.createDataFrame([(i, i, f"text {i}", START, f"m{i}") for i in range(5)], columns)
    none, notice = posts.where("false"), spark.createDataFrame([(3,)], "post_id long")
    store.add(0, posts, notice.where("false"))
    real, calls = ErasablePosts._write, []

    def dies(self, rows):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("killed")
        real(self, rows)

    with monkeypatch.context() as broken:
        broken.setattr(ErasablePosts, "_write", dies)
        with pytest.raises(RuntimeError):
            store.add(1, none, notice)
    for _ in range(2):
        store.add(1, none, notice)
        rows = {r["post_id"]: (r["deleted"], r["text"]) for r in store.current().collect()}
        assert rows == {i: (i == 3, None if i == 3 else f"text {i}") for i in range(5)}
        assert "text 3" not in _stored_text(store.folder)


def test_each_message_is_relayed_and_classified_once(spark, scratch):
    from plover.plans.sentiment import fit_text_classifier

    folder, out, model = scratch("topic"), scratch("out"), scratch("model")
    fit_text_classifier(spark, table_dir("sf0.001"), model)
    first = [("a", _post(1, "Coffee, please")), ("b", _post(2, "RT @x: coffee")), ("c", _post(3, "kaffee")), ("d", _post(4, "delay of my train", "de"))]
    late = [("a", _post(1, "Coffee, please")), ("e", _post(5, "my train: another DELAY")), ("f", b"\xff"), ("e", _post(5, "my train: another DELAY"))]
    _land(folder, 0, first)
    want = [("a", "Coffee, please")]
    for part, messages in ((1, late), (2, first + late)):
        got = jobs.live_sentiment(spark, folder, model, out).collect()
        assert sorted((r["message_id"], r["tweet"]) for r in got) == want and {r["sentiment"] for r in got} <= {"0", "1"}
        _land(folder, part, messages)
        want = [("a", "Coffee, please"), ("e", "my train: another DELAY")]
    assert sorted(r["message_id"] for r in jobs.live_sentiment(spark, folder, model, out).collect()) == ["a", "e"]
    sent = topics.read_topic(spark, f"{out}/relay", topics.topic_table_pattern("relay_messages"))
    assert sorted(r["message_id"] for r in sent.collect()) == ["a", "e"]
