"""Decoding post and quote messages, and the per-message fit."""

import datetime as dt
import json

from plover.operators import messages as MSG

ENV = "message_id string, publish_ts timestamp_ntz, payload binary"
T0 = dt.datetime(2024, 1, 2, 9, 0)


def _topic(spark, payloads):
    return spark.createDataFrame(
        [(f"m{i}", T0 + dt.timedelta(seconds=i), p if isinstance(p, bytes) else p.encode()) for i, p in enumerate(payloads)], ENV
    )


def test_post_payload_outcomes(spark):
    # Made-up payloads for the test, including deliberately broken JSON and invalid UTF-8.
    payloads = [
        '{"text":"big news","retweeted":false}', '{"text":"big news","retweeted":true}',
        '{"text":"see RT @x","retweeted":false}', '{"text":"rt @x","retweeted":null}',
        '{"notice":1}', '{"text": "broken', b"\xff\xfe", '{"text": 5}', "{'text': 'python literal'}",
    ]
    parsed = {r["message_id"]: r for r in MSG.parse_posts(_topic(spark, payloads)).collect()}
    assert [parsed[f"m{i}"]["ok"] for i in range(9)] == [True, True, True, True, False, False, False, False, False]
    assert parsed["m3"]["retweeted"] is None and parsed["m1"]["retweeted"] is True
    from plover.functions.text import is_repost_text, not_true
    from pyspark.sql import functions as F

    kept = MSG.parse_posts(_topic(spark, payloads)).where(
        F.col("ok") & not_true(F.col("retweeted")) & ~is_repost_text(F.col("text")))
    assert sorted(r["message_id"] for r in kept.collect()) == ["m0", "m3"]


def test_readable_posts_fields(spark):
    payload = json.dumps({"created_at": "Mon Jan 01 06:30:25 -0130 2024", "id": 17, "text": "café",
                          "lang": "fr", "user": {"id": 9, "screen_name": "ann"}})
    row = MSG.readable_posts(_topic(spark, [payload, '{"id": 1.5, "text": "x"}'])).orderBy("message_id").collect()
    assert (row[0]["post_id"], row[0]["text"], row[0]["user_handle"], row[0]["retweeted"]) == (17, "café", "ann", None)
    assert row[0]["created_at"] == dt.datetime(2024, 1, 1, 8, 0, 25)
    assert row[1]["reason"] == "no integer id"


def _series(bars):
    return json.dumps({"Meta Data": {"symbol": "ZZZ"}, "Time Series (1min)": {
        k: {"open": str(o), "high": str(o), "low": str(o), "close": str(c), "volume": "10"} for k, o, c in bars}})


def test_quote_fixture_and_per_message_models(spark):
    one = {"Time Series (1min)": {"2024-01-02 09:31:00": {"open": "10.0", "high": "21.5", "low": "9.5",
                                                            "close": "21.0", "volume": "300"}}}
    bars = MSG.quote_bars(_topic(spark, [json.dumps(one)])).first()
    assert (bars["open"], bars["high"], bars["low"], bars["close"], bars["volume"]) == (10.0, 21.5, 9.5, 21.0, 300)
    up = [(f"2024-01-02 09:{m:02d}:00", float(m), 2.0 * m + 1) for m in range(10)]
    down = [(f"2024-01-02 10:{m:02d}:00", float(m + 20), 50.0 - (m + 20)) for m in range(10)]
    single = [("2024-01-02 11:00:00", 1.0, 2.0)]
    topic = _topic(spark, [_series(up), _series(down), _series(single), '{"Meta Data": {}}'])
    out = MSG.fit_per_message(MSG.quote_bars(topic)).collect()
    by_message = {}
    for r in out:
        by_message.setdefault(r["message_id"], []).append(r)
    assert sorted(by_message) == ["m0", "m1"] and all(len(v) == 2 for v in by_message.values())
    for r in by_message["m0"]:
        assert abs(r["predicted_close"] - (2 * r["open"] + 1)) < 1e-9
    for r in by_message["m1"]:
        assert abs(r["predicted_close"] - (50 - r["open"])) < 1e-9


def test_bad_bar_fields_are_null(spark):
    # A made-up quote message with deliberately bad fields.
    payload = json.dumps({"Time Series (1min)": {"2024-01-02 09:31:00": {"open": "1", "close": ""},
                                                  "bad key": {"open": "x", "close": "2", "volume": "7.0"}}})
    got = {r["bar_key"]: r for r in MSG.quote_bars(_topic(spark, [payload])).collect()}
    assert got["2024-01-02 09:31:00"]["close"] is None and got["2024-01-02 09:31:00"]["volume"] is None
    assert got["bad key"]["bar_time"] is None and got["bad key"]["open"] is None and got["bad key"]["volume"] == 7
