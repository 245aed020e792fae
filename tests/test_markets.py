"""Influence ranks against a direct solution, and which posts count towards a symbol."""

import datetime as dt

import numpy as np
import pytest

from plover.operators import accounts, quotes
from plover.plans import markets
from conftest import table_dir


def _solution(handles, links):
    """Ranks from the linear equations themselves."""
    place, n = {h: i for i, h in enumerate(handles)}, len(handles)
    passed = np.zeros((n, n))
    for a in handles:
        targets = [b for x, b in links if x == a]
        for b in targets or handles:
            passed[place[b], place[a]] = 1 / len(targets or handles)
    return dict(zip(handles, np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n)), strict=True))


# Made-up posts: a ring, a chain, an account without links, self-mentions and unknown names.
POSTS = [("A", "@b hi @b"), ("b", "(@a) @C!"), ("c", "@a, @nobody"), ("d", "x@a @D @e_1."), ("e_1", None), ("E_1", "@f@a"), ("f", "@é @e_1é")]


@pytest.mark.parametrize("source", ["made", "odd"])
def test_ranks_solve_the_equations(spark, source):
    if source == "made":
        posts = spark.createDataFrame(POSTS, "user_handle string, text string")
    else:
        posts = markets._posts(spark, table_dir("odd"), "user_handle")
    links = [tuple(r) for r in accounts.mention_links(posts).collect()]
    if source == "made":
        assert sorted(links) == [("a", "b"), ("b", "c"), ("c", "a"), ("d", "e_1"), ("e_1", "f"), ("f", "e_1")]
    handles = sorted({r[0].lower() for r in posts.select("user_handle").collect()})
    want = _solution(handles, links)
    got = accounts.rank_by_links(spark.createDataFrame([(h,) for h in handles], "account string"), accounts.mention_links(posts)).collect()
    assert len(got) == len(handles) and abs(sum(r["rank"] for r in got) - 1) < 1e-9
    for row in got:
        assert row["rank"] == pytest.approx(want[row["account"]], rel=1e-3)
        assert row["linked_by"] == sum(b == row["account"] for _, b in links)


def test_whole_cashtags_count_once_in_any_case(spark):
    texts = ["$qzx7! $QZX7", "$QZX70", "a$QZX7", "QZX7", "$$qzx7", None, "$QZX7é"]
    posts = spark.createDataFrame(list(enumerate(texts)), "post_id long, text string")
    found = markets._mentions(posts, spark.createDataFrame([("QZX7",)], "symbol string")).collect()
    assert sorted((r["post_id"], r["symbol"]) for r in found) == [(0, "QZX7"), (2, "QZX7"), (4, "QZX7")]


def test_later_days_never_change_a_backtest(spark):
    rng = np.random.default_rng(3)
    rows = [("S", dt.datetime(2024, 1, 1 + i // 20, 9, i % 20), float(100 + x), float(3 + 2 * x + e))
            for i, (x, e) in enumerate(zip(rng.normal(size=100), rng.normal(size=100) / 10, strict=True))]
    bars = spark.createDataFrame(rows, "symbol string, bar_time timestamp_ntz, open double, close double")
    whole = {r["day"]: r for r in quotes.backtest(bars).collect()}
    first = {r["day"]: r for r in quotes.backtest(bars.where("bar_time < '2024-01-04'")).collect()}
    assert len(whole) == 4 and len(first) == 2 and all(whole[day] == row for day, row in first.items())
    assert all(r["rmse"] < 0.2 < r["naive_rmse"] for r in whole.values())


def test_posts_and_prices_add_up(spark, scratch):
    from plover.plans.sentiment import fit_text_classifier

    model = scratch("model")
    fit_text_classifier(spark, table_dir("sf0.001"), model)
    days = markets.sentiment_and_price_by_day(spark, table_dir("odd"), model).collect()
    assert len(days) == markets.daily_quote_bars(spark, table_dir("odd")).count()
    assert all((r["negative_share"] is None) == (r["posts"] == 0) and 0 <= r["negative"] <= r["posts"] for r in days)
