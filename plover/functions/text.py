"""Text cleaning and token expressions for post texts.

Every function takes and returns a ``Column`` and uses only built-in Spark functions (regular
expressions and higher-order array functions), so cleaning runs inside the JVM with no Python
round trip.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A run of white space: ASCII spaces, tabs, CR, LF, and Unicode space and line separators.
WHITESPACE = r"[\s\p{Z}]+"
# A term: a maximal run of two or more Unicode letters, digits or underscores.
TERM = r"[\p{L}\p{N}_]{2,}"
# A word: a maximal run of one or more Unicode letters, digits or underscores.
WORD = r"[\p{L}\p{N}_]+"
# A hashtag: '#' opening a white-space token, then a run of letters, digits or underscores.
HASHTAG = r"(?<![^\s\p{Z}])#([\p{L}\p{N}_]+)"
# The ASCII punctuation characters, as one string.
ASCII_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
# The repost marker searched for anywhere in a post text.
REPOST_MARKER = "RT @"


def whitespace_tokens(text: Column) -> Column:
    """Non-empty tokens of ``text`` split on white space; null stays null."""
    return F.filter(F.split(text, WHITESPACE), lambda w: w != "")


def drop_prefixed_tokens(text: Column, prefix: str) -> Column:
    """Drop every white-space token starting with ``prefix`` and join the rest with one space."""
    kept = F.filter(
        F.split(text, WHITESPACE), lambda w: (w != "") & ~w.startswith(prefix)
    )
    return F.array_join(kept, " ")


def drop_mentions(text: Column) -> Column:
    """Remove tokens that start with '@' (handles); an inner '@' as in a@b.c stays."""
    return drop_prefixed_tokens(text, "@")


def drop_hashtags(text: Column) -> Column:
    """Remove tokens that start with '#', whole."""
    return drop_prefixed_tokens(text, "#")


def squash_non_alnum(text: Column) -> Column:
    """Replace each run of characters outside ASCII letters and digits by one space."""
    return F.regexp_replace(text, r"[^A-Za-z0-9]+", " ")


def keep_alnum(text: Column) -> Column:
    """Delete every character that is not a Unicode letter or digit."""
    return F.regexp_replace(text, r"[^\p{L}\p{N}]", "")


def strip_markup(text: Column) -> Column:
    """Remove cashtags, a leading 'RT', URLs with the rest of their line, and '#' signs.

    The steps run in this order; nothing is trimmed or re-cased.
    """
    out = F.regexp_replace(text, r"\$[\p{L}\p{N}_]*", "")
    out = F.regexp_replace(out, r"^RT[\s\p{Z}]+", "")
    out = F.regexp_replace(out, r"https?://[^\r\n]*[\r\n]*", "")
    return F.regexp_replace(out, "#", "")


def terms(text: Column) -> Column:
    """Lower-cased terms of two or more letters, digits or underscores, in text order."""
    return F.regexp_extract_all(F.lower(text), F.lit(TERM), 0)


def words(text: Column) -> Column:
    """Lower-cased maximal runs of letters, digits or underscores (any length)."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), 0)


def hashtags(text: Column) -> Column:
    """Distinct lower-cased hashtags of a text ('#Coffee!' gives 'coffee'; '#' alone none)."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(HASHTAG), 1))


def is_repost_text(text: Column) -> Column:
    """True when the text contains the repost marker 'RT @' anywhere (case matters)."""
    return F.coalesce(text.contains(REPOST_MARKER), F.lit(False))


def starts_as_repost(text: Column) -> Column:
    """True when the text opens with the repost marker 'RT @'."""
    return F.coalesce(text.startswith(REPOST_MARKER), F.lit(False))


def not_true(flag: Column) -> Column:
    """True for false and null flags."""
    return ~F.coalesce(flag, F.lit(False))


def is_punctuation_piece(token: Column) -> Column:
    """True when the token is a substring of the ASCII punctuation string ('()' yes, '...' no)."""
    return F.instr(F.lit(ASCII_PUNCTUATION), token) > 0


def drop_leading_field(value: Column) -> tuple[Column, Column]:
    """Split a CSV line at its first comma: (text before it, other fields joined by spaces).

    Quotes are not interpreted, so a quoted comma also becomes a space.
    """
    parts = F.split(value, ",", -1)
    lead = F.element_at(parts, 1)
    rest = F.array_join(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), " ")
    return lead, rest


# Emoticons: eyes, perhaps a dash, and a mouth; a laughing face as a word of its own; a heart.
EMOTICON = r"(?:[:;=]-?[()DPp/|]|(?<![\p{L}\p{N}])[xX]D(?![\p{L}\p{N}])|<3)"
# Post tokens, tried in order: URLs, emoticons, hashtags and cashtags, words (with inner
# apostrophes or hyphens), ellipses, and any other single non-space character.
POST_TOKEN = (
    r"https?://[^\s\p{Z}]+|" + EMOTICON + r"|[#$][\p{L}\p{N}_]+"
    r"|[\p{L}\p{N}_]+(?:['\-][\p{L}\p{N}_]+)*|\.(?:\.)+|[^\s\p{Z}]"
)
# A handle: '@' with all word characters behind it, unless it stands inside a word, as in an address.
HANDLE = r"(?<![\p{L}\p{N}_])@[\p{L}\p{N}_]+"


def post_tokens(text: Column) -> Column:
    """Normalised tokens of a post: handles dropped, runs of one character cut to three,
    everything lower-cased except emoticons (whose case carries meaning, as in ':D')."""
    shortened = F.regexp_replace(text, r"(.)\1{2,}", "$1$1$1")
    no_handles = F.regexp_replace(shortened, HANDLE, " ")
    tokens = F.regexp_extract_all(no_handles, F.lit(POST_TOKEN), 0)
    return F.transform(tokens, lambda t: F.when(t.rlike("^" + EMOTICON + "$"), t).otherwise(F.lower(t)))


def ascii_words(text: Column) -> Column:
    """Lower-cased maximal runs of ASCII letters a-z."""
    return F.regexp_extract_all(F.lower(text), F.lit("[a-z]+"), 0)
