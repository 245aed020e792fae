"""Text cleaning, tokens, hashtags and stems."""

from pyspark.sql import functions as F

from plover.functions import text as T
from plover.operators.tokens import filter_tokens
from plover.plans.sentiment import clean_post_line


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "t string").select(expr(F.col("t")).alias("o")).first()["o"]


def test_post_line_cleaning_fixtures(spark):
    cases = {
        "7,@ann loving it, truly! #happy": "loving it truly ",
        '8,"@bob hi, there"': " bob hi there ",
        "9,@a #b": "",
        "10,café a@b.c": "caf a b c",
    }
    for line, expected in cases.items():
        assert _one(spark, clean_post_line, line) == expected


def test_drop_mentions_and_hashtags(spark):
    assert _one(spark, T.drop_mentions, "  @x hi\ta@b.c\r\n@y  ") == "hi a@b.c"
    assert _one(spark, T.drop_hashtags, "#a b#c #d e") == "b#c e"
    assert _one(spark, T.drop_mentions, None) is None


def test_strip_markup_fixture(spark):
    assert _one(spark, T.strip_markup, "RT $ABC up #big http://x.test/z more") == "up big "
    assert _one(spark, T.strip_markup, "see https://a.b/c d\r\nnext $X_1y line") == "see next  line"


def test_squash_and_keep_alnum(spark):
    assert _one(spark, T.squash_non_alnum, "café__x!!") == "caf x "
    assert _one(spark, T.keep_alnum, "-12.5") == "125"
    assert _one(spark, T.keep_alnum, "café! ½_") == "café½"


def test_terms_and_hashtags(spark):
    assert _one(spark, T.terms, "A ab_c, Ünïcode x 42") == ["ab_c", "ünïcode", "42"]
    assert sorted(_one(spark, T.hashtags, "#Coffee! #coffeenews a#b # #x_1 ##y")) == ["coffee", "coffeenews", "x_1"]


def test_filter_tokens_fixture(spark):
    rows = spark.createDataFrame([(1, ["the", "good", "good", ":)", "!", "()", "..."])], "id int, tokens array<string>")
    # A made-up term list: one stop word and one emoticon.
    terms = spark.createDataFrame([("the", "stopword"), (":)", "emoticon")], "term string, kind string")
    assert filter_tokens(rows, "id", "tokens", terms).first()["tokens"] == ["good", "good", "..."]


def test_filter_tokens_join_path_matches_inline(spark, monkeypatch):
    import plover.operators.tokens as tokens_module

    rows = spark.createDataFrame([(1, ["a", "b", "a", "!!", "-"]), (2, ["b"]), (3, [])], "id int, tokens array<string>")
    terms = spark.createDataFrame([("b", "stopword")], "term string, kind string")
    inline = {r["id"]: r["tokens"] for r in filter_tokens(rows, "id", "tokens", terms).collect()}
    monkeypatch.setattr(tokens_module, "INLINE_TERMS_LIMIT", 0)
    joined = {r["id"]: r["tokens"] for r in tokens_module.filter_tokens(rows, "id", "tokens", terms).collect()}
    assert inline == joined == {1: ["a", "a", "!!"], 2: [], 3: []}


def test_post_tokens(spark):
    got = _one(spark, T.post_tokens, "@ann Sooooo HAPPY :D see http://x.y/z #Fun")
    assert got == ["sooo", "happy", ":D", "see", "http://x.y/z", "#fun"]


def test_long_handles_go_whole(spark):
    assert _one(spark, T.post_tokens, "hi @a_handle_of_20_chars! me@mail.example xD ;-)") == [
        "hi", "!", "me", "@", "mail", ".", "example", "xD", ";-)"]


def test_filter_tokens_repeated_keys_and_null_lists(spark, monkeypatch):
    import plover.operators.tokens as tokens_module

    rows = spark.createDataFrame([(1, ["a", "b"]), (1, ["c"]), (2, None)], "id int, tokens array<string>")
    terms = spark.createDataFrame([("b",)], "term string")
    for limit in (10, 0):
        monkeypatch.setattr(tokens_module, "INLINE_TERMS_LIMIT", limit)
        got = tokens_module.filter_tokens(rows, "id", "tokens", terms)
        assert sorted(map(tuple, got.collect()), key=str) == [(1, ["a"]), (1, ["c"]), (2, None)]
