"""Streams over a topic cut into several files equal the batch result, and a restart adds
nothing."""

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq

from pyspark.sql import functions as F

from plover.operators import messages as MSG
from plover.streaming import jobs
from plover.streaming.engine import BatchOutput, run_until_caught_up
from plover.sources.topics import read_topic_stream
from conftest import table_dir

ENV = "message_id string, publish_ts timestamp_ntz, payload binary"
T0 = dt.datetime(2024, 1, 1, 6, 0)


def _post(i, text, retweeted=False, post_id=None):
    return json.dumps({"created_at": f"Mon Jan 01 06:{i % 60:02d}:00 +0000 2024", "id": post_id or 1000 + i,
                       "text": text, "lang": "en", "user": {"id": 7, "screen_name": "u"}, "retweeted": retweeted}).encode()


ARROW_ENV = pa.schema([("message_id", pa.string()), ("publish_ts", pa.timestamp("us")), ("payload", pa.binary())])


def _write_file(rows, path):
    """Write envelope rows as one Parquet file (microsecond wall-clock timestamps)."""
    table = pa.Table.from_pylist([dict(zip(ARROW_ENV.names, r)) for r in rows], schema=ARROW_ENV)
    pq.write_table(table, path)


def _write_topic(spark, folder, name, parts):
    """Write each part as its own file named <name>-<k>.parquet, in arrival order."""
    os.makedirs(folder, exist_ok=True)
    for k, rows in enumerate(parts):
        _write_file(rows, f"{folder}/{name}-{k}.parquet")


def _messages():
    """Made-up post messages for the test, with a redelivery, invalid UTF-8 and a repost."""
    rows = [(f"m{i}", T0 + dt.timedelta(minutes=i), _post(i, f"post {i} #tag")) for i in range(12)]
    rows.append(("m3", T0 + dt.timedelta(days=3), _post(3, "post 3 #tag")))  # redelivered days later
    rows.append(("bad", T0 + dt.timedelta(minutes=30), b"\xff not utf8"))
    rows.append(("rt", T0 + dt.timedelta(minutes=31), _post(31, "RT @x: copy")))
    return rows


def test_land_post_messages_equals_batch_over_cuts(spark, scratch):
    folder = scratch("topic")
    rows = _messages()
    _write_topic(spark, folder, "post_messages", [rows[:5], rows[5:9], rows[9:]])
    out = scratch("landed")
    # The job reads '<folder>/post_messages.parquet'; point a small stream at the cut files instead.
    landed, rejects = BatchOutput(f"{out}/posts"), BatchOutput(f"{out}/rejects")

    def handle(batch, batch_id):
        parsed = MSG.readable_posts(batch)
        rejects.write(parsed.where(F.col("reason").isNotNull()).select("message_id", "reason"), batch_id)
        good = parsed.where(F.col("reason").isNull()).select("message_id", "publish_ts", "post_id", "text")
        landed.write(MSG.first_copy(good, "post_id", ["publish_ts", "message_id"]), batch_id)

    for _ in range(2):
        run_until_caught_up(read_topic_stream(spark, folder, "post_messages-*.parquet", 1), handle, f"{out}/cp")
    got = sorted((r["post_id"], r["message_id"]) for r in landed.first_copies(spark, "post_id", ["publish_ts", "message_id"]).collect())
    batch = MSG.first_copy(MSG.readable_posts(spark.createDataFrame(rows, ENV)).where(F.col("reason").isNull()),
                           "post_id", ["publish_ts", "message_id"])
    assert got == sorted((r["post_id"], r["message_id"]) for r in batch.collect())
    assert len(got) == 13
    assert [r["message_id"] for r in rejects.read(spark).collect()] == ["bad"]


def test_relay_and_dedup_jobs_restart_cleanly(spark, scratch):
    folder = scratch("tables")
    os.makedirs(folder, exist_ok=True)
    _write_file(_messages(), f"{folder}/post_messages.parquet")
    relay_out, dedup_out = scratch("relay"), scratch("dedup")
    for _ in range(2):  # the second call resumes from the checkpoint and must add nothing
        relayed = jobs.stream_relay_posts(spark, folder, output=relay_out)
        texts = sorted(r["text"] for r in relayed.collect())
        assert len(texts) == 12 and not any(t.startswith("RT @") for t in texts)
        deduped = jobs.stream_dedup_messages(spark, folder, output=dedup_out)
        rows = deduped.collect()
        counts = {r["message_id"]: r["publish_ts"] for r in rows}
        assert len(rows) == len(counts) == 14 and counts["m3"] == T0 + dt.timedelta(minutes=3)


def test_read_message_stream_decodes(spark, scratch):
    folder = scratch("tables")
    os.makedirs(folder, exist_ok=True)
    _write_file(_messages(), f"{folder}/post_messages.parquet")
    out = scratch("read")
    got = {r["message_id"]: r["payload_text"] for r in jobs.read_message_stream(spark, folder, output=out).collect()}
    assert got["bad"] is None and "post 1 #tag" in got["m1"]
    again = jobs.read_message_stream(spark, folder, output=out)  # resumes: nothing new to add
    assert again.count() == 15


def _cut_topic(source, folder, name, parts=3):
    """Copy a topic table into ``parts`` files in arrival order: <name>.parquet, <name>-1..."""
    table = pq.read_table(source)
    size = -(-table.num_rows // parts)
    for k in range(parts):
        piece = table.slice(k * size, size)
        pq.write_table(piece, f"{folder}/{name}.parquet" if k == 0 else f"{folder}/{name}-{k}.parquet")


def test_stream_jobs_equal_batch_when_cut_into_batches(spark, scratch, monkeypatch):
    from conftest import table_dir
    from plover.plans import messages as batch_jobs

    source = table_dir("sf0.001")
    folder = scratch("cut")
    os.makedirs(folder)
    for name in ("quote_messages", "post_messages"):
        _cut_topic(f"{source}/{name}.parquet", folder, name)
    monkeypatch.setattr(jobs, "MAX_FILES_PER_TRIGGER", 1)

    fit_out, bars_out, posts_out = scratch("fit"), scratch("bars"), scratch("posts")
    for _ in range(2):  # the second call resumes from the checkpoints and must add nothing
        fitted = sorted(tuple(r) for r in jobs.stream_fit_per_message(spark, folder, output=fit_out).collect())
        bars = sorted(tuple(r) for r in jobs.land_quote_bars(spark, folder, output=bars_out).collect())
        landed = sorted(tuple(r) for r in jobs.land_post_messages(spark, folder, output=posts_out).collect())
        expected_fit = sorted(
            (r["message_id"], r["bar_time"], r["open"], r["predicted_close"])
            for r in batch_jobs.attach_predictions(spark, source).collect())
        assert [f[:3] for f in fitted] == [e[:3] for e in expected_fit]
        assert all(abs(f[3] - e[3]) <= 1e-9 * max(1.0, abs(e[3])) for f, e in zip(fitted, expected_fit))
        first = MSG.first_copy(spark.read.parquet(f"{source}/quote_messages.parquet"), "message_id", ["publish_ts", "payload"])
        assert bars == sorted(tuple(r) for r in MSG.quote_bars(first).drop("publish_ts", "bar_key").collect())
        readable = MSG.readable_posts(spark.read.parquet(f"{source}/post_messages.parquet")).where(F.col("reason").isNull())
        once = MSG.first_copy(readable, "post_id", ["publish_ts", "message_id"]).select(
            "post_id", "created_at", "user_id", "user_handle", "lang", "retweeted", "text")
        assert landed == sorted(tuple(r) for r in once.collect())
    assert len(os.listdir(f"{fit_out}/predictions")) >= 3


def test_topics_stored_as_folders_read_like_single_files(spark, scratch):
    """Spark writes a topic as a folder of part files; batch and stream readers must see all rows."""
    from plover.plans import messages

    source, folder = table_dir("sf0.001"), scratch("folder-topics")
    for name in ("post_messages", "quote_messages"):
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    for job in (messages.parse_posts, messages.flatten_series, jobs.read_message_stream):
        assert job(spark, folder).count() == job(spark, source).count() > 0


def test_a_late_first_copy_gives_the_one_batch_result(spark, scratch, monkeypatch):
    """Made-up posts and bars whose earlier copy, with another content, arrives in the second batch."""
    def series(close):
        bars = {f"2024-01-01 10:{m:02d}:00": {"open": str(m), "close": str(close * m), "volume": "1"} for m in range(20)}
        return json.dumps({"Meta Data": {"symbol": "AB"}, "Time Series (1min)": bars}).encode()

    late, early = T0 + dt.timedelta(hours=2), T0
    cut, whole = scratch("two-batches"), scratch("one-batch")
    for name, copies in {
        "post_messages": [("m", late, _post(1, "later #b")), ("m", early, _post(1, "earlier #a"))],
        "quote_messages": [("q", late, series(3)), ("q", early, series(2))],
    }.items():
        _write_topic(spark, cut, name, [[row] for row in copies])
        os.makedirs(whole, exist_ok=True)
        _write_file(copies, f"{whole}/{name}.parquet")
    monkeypatch.setattr(jobs, "MAX_FILES_PER_TRIGGER", 1)
    for job in (jobs.stream_dedup_messages, jobs.land_post_messages, jobs.stream_relay_posts, jobs.stream_post_counts_per_minute,
                jobs.stream_hashtag_counts_per_hour, jobs.land_quote_bars, jobs.stream_fit_per_message):
        rows = sorted(map(tuple, job(spark, cut).collect()), key=str)
        assert rows and rows == sorted(map(tuple, job(spark, whole).collect()), key=str), job.__name__
    assert [r["text"] for r in jobs.land_post_messages(spark, cut).collect()] == ["earlier #a"]


def test_the_classifier_reads_the_relay_topic(spark, scratch):
    out = scratch("relayed")
    relayed = jobs.stream_relay_posts(spark, table_dir("sf0.001"), output=out)
    os.symlink(f"{table_dir('sf0.001')}/labelled_posts.parquet", f"{out}/relay/labelled_posts.parquet")
    scored = jobs.stream_classify(spark, f"{out}/relay")
    assert sorted((r["message_id"], r["tweet"]) for r in scored.collect()) == sorted(map(tuple, relayed.collect()))
